-- The facts after each key's last valid report has replaced or added one.
WITH sent AS (${newest_reports}), same AS (
    SELECT * EXCLUDE (record_id) FROM sent INTERSECT SELECT * FROM weekly_logs
)
SELECT s.* EXCLUDE (record_id), s.record_id, CASE
    WHEN w.hospital_pk IS NULL THEN 'inserted'
    WHEN same.hospital_pk IS NULL THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM sent s
LEFT JOIN weekly_logs w USING (hospital_pk, collection_week)
LEFT JOIN same USING (hospital_pk, collection_week)
UNION ALL
SELECT *, NULL, 'unchanged' FROM weekly_logs ANTI JOIN sent USING (hospital_pk, collection_week)
