-- Every loaded week from each hospital's first on, with its fact if it reported one.
SELECT spans.hospital_pk, weeks.collection_week, first_week, last_week,
    w.hospital_pk IS NOT NULL AS reported, COLUMNS('_avg')
FROM (
    SELECT hospital_pk, min(collection_week) AS first_week, max(collection_week) AS last_week
    FROM weekly_logs GROUP BY hospital_pk
) spans
JOIN (SELECT DISTINCT collection_week FROM weekly_logs) weeks ON collection_week >= first_week
LEFT JOIN weekly_logs w USING (hospital_pk, collection_week)
