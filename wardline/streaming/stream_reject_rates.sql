-- The share of bad capacity rows in 28-day windows that start on Mondays.
SELECT window_start, count(*) AS rows_seen, count(*) FILTER (NOT well_formed) AS malformed,
    count(rule_name) FILTER (well_formed) AS rejected,
    (malformed + rejected) / rows_seen AS bad_share
FROM (
    SELECT *, date_trunc('week', received_at)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM (${checked_capacity}) JOIN feed_files USING (load_id)
)
GROUP BY window_start
