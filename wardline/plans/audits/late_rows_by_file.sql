-- How late the dated rows of each capacity file arrive.
WITH dated AS (
    SELECT load_id, collection_week AS week, received_at::DATE - collection_week AS days
    FROM (${clean_capacity}) JOIN feed_files USING (load_id)
    WHERE collection_week IS NOT NULL
), compared AS (
    SELECT *, greatest(
        (${newest_week}), (SELECT max(week) FROM dated earlier WHERE earlier.load_id < d.load_id)
    ) AS frontier
    FROM dated d
)
SELECT load_id, count(*) AS dated_rows, min(week) AS oldest_week, max(week) AS newest_week,
    frontier, count(*) FILTER (week < frontier) AS late_rows,
    avg(days) AS mean_lag_days, max(days)::INT AS max_lag_days
FROM compared
GROUP BY load_id, frontier
