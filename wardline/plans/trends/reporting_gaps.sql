-- The runs of loaded weeks that a hospital missed.
SELECT hospital_pk, min(collection_week) AS first_missed, max(collection_week) AS last_missed,
    count(*) AS weeks_missed, max(collection_week) = (${newest_week}) AS ongoing
FROM (
    SELECT *, sum(reported::INT) OVER (PARTITION BY hospital_pk ORDER BY collection_week) AS sent
    FROM (${expected_weeks})
)
WHERE NOT reported
GROUP BY hospital_pk, sent
