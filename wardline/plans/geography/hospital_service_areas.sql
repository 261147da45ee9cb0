-- Each hospital's nearest larger neighbour within 50 km, followed up to its hub.
WITH RECURSIVE sized AS (
    SELECT *, adult_beds_available_avg AS beds FROM (${mapped_facts}) WHERE beds > 0
), parents AS (
    SELECT a.hospital_pk, a.beds, b.hospital_pk AS parent_pk
    FROM sized a LEFT JOIN sized b ON b.beds > a.beds AND (${great_circle_metres}) <= 50000
    QUALIFY row_number() OVER (
        PARTITION BY a.hospital_pk ORDER BY (${great_circle_metres}), b.hospital_pk
    ) = 1
), areas AS (
    SELECT *, hospital_pk AS hub_pk, 0 AS hops FROM parents WHERE parent_pk IS NULL
    UNION ALL
    SELECT p.*, hub_pk, hops + 1 FROM parents p JOIN areas ON p.parent_pk = areas.hospital_pk
)
SELECT hospital_pk, parent_pk, hub_pk, hops, sum(beds) OVER (PARTITION BY hub_pk) AS area_beds
FROM areas
