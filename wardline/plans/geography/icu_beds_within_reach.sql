-- The ICU beds within 25 km of each ZIP's centre, by measuring to every ICU.
WITH centres AS (
    SELECT zipcode, list_sort(list(longitude))[(count(*) + 1) // 2] AS longitude,
        list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude
    FROM hospital h WHERE abs(h.longitude) <= 180 AND abs(h.latitude) <= 90
    GROUP BY zipcode
), icus AS (
    SELECT * FROM (${mapped_facts})
    WHERE icu_beds_available_avg > 0 AND icu_beds_occupied_avg IS NOT NULL
)
SELECT a.zipcode, count(b.hospital_pk) AS hospitals,
    coalesce(sum(icu_beds_available_avg), 0) AS icu_beds_available,
    coalesce(sum(icu_beds_occupied_avg), 0) AS icu_beds_used
FROM centres a LEFT JOIN icus b ON (${great_circle_metres}) <= 25000
GROUP BY a.zipcode
