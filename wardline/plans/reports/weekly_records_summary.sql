-- The number of facts per week.
SELECT collection_week, count(*) AS records_loaded FROM weekly_logs GROUP BY ALL ORDER BY ALL
