-- Runs of three or more consecutive weeks with identical figures.
WITH marked AS (
    SELECT *, (collection_week - 7, figures) IS DISTINCT FROM lag((collection_week, figures))
        OVER (PARTITION BY hospital_pk ORDER BY collection_week) AS opens
    FROM (SELECT *, list_value(*COLUMNS('_avg')) AS figures FROM weekly_logs)
), runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY hospital_pk ORDER BY collection_week) AS run
    FROM marked
)
SELECT hospital_pk, min(collection_week) AS first_week, max(collection_week) AS last_week,
    count(*) AS weeks, adult_beds_occupied_avg
FROM runs
GROUP BY hospital_pk, run, adult_beds_occupied_avg
HAVING weeks >= 3 AND adult_beds_occupied_avg > 0
