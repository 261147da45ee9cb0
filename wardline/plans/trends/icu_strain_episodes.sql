-- Runs of consecutive weeks with an ICU at least 90% full.
WITH marked AS (
    SELECT *, (lag(icu) OVER past >= 0.9 AND lag(collection_week) OVER past = collection_week - 7)
        IS NOT TRUE AS opens
    FROM (${fact_occupancies})
    WINDOW past AS (PARTITION BY hospital_pk ORDER BY collection_week)
), episodes AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY hospital_pk ORDER BY collection_week) AS episode
    FROM marked WHERE icu >= 0.9
)
SELECT hospital_pk, min(collection_week) AS first_week, max(collection_week) AS last_week,
    count(*) AS weeks, max(icu) AS peak_occupancy,
    first(collection_week ORDER BY icu DESC, collection_week) AS peak_week
FROM episodes
GROUP BY hospital_pk, episode
