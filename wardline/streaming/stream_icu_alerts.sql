-- The reports that raise or clear a hospital's ICU alert.
WITH advancing AS (
    SELECT *, icu_beds_occupied_avg / nullif(icu_beds_available_avg, 0) AS icu_occupancy
    FROM (${checked_capacity})
    WHERE is_valid AND icu_occupancy IS NOT NULL
    QUALIFY (collection_week > max(collection_week) OVER (
        PARTITION BY hospital_pk ORDER BY load_id, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT hospital_pk, collection_week, if(icu_occupancy >= 0.9, 'raised', 'cleared') AS event,
    icu_occupancy, record_id
FROM advancing
WHERE icu_occupancy >= 0.9 OR icu_occupancy < 0.8
QUALIFY event <> lag(event, 1, 'cleared') OVER (PARTITION BY hospital_pk ORDER BY collection_week)
