-- The three nearest ICUs with room for each nearly full one, by trying them all.
WITH icus AS (${mapped_facts})
SELECT a.hospital_pk,
    (row_number() OVER (PARTITION BY a.hospital_pk ORDER BY distance_m, target_pk))::INT AS place,
    target_pk, distance_m, free_icu_beds
FROM icus a, LATERAL (
    SELECT b.hospital_pk AS target_pk, (${great_circle_metres}) AS distance_m,
        b.icu_beds_available_avg - b.icu_beds_occupied_avg AS free_icu_beds
    FROM icus b WHERE b.icu < 0.9 AND a.icu >= 0.9
)
QUALIFY place <= 3
