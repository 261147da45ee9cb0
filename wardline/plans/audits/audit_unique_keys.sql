-- The keys that a feed repeats or that are already stored.
WITH stored AS (
    SELECT 'capacity' AS feed, hospital_pk, collection_week AS key_date FROM weekly_logs
    UNION ALL SELECT 'quality', hospital_pk, date_updated FROM hospital_quality
), sent AS (
    SELECT *, count(*) OVER (PARTITION BY feed, hospital_pk, key_date, load_id) AS in_file
    FROM (${checked_feeds})
    WHERE hospital_pk IS NOT NULL AND key_date IS NOT NULL
)
SELECT feed, hospital_pk, key_date, count(*) AS feed_rows, count(DISTINCT load_id) AS files,
    max(in_file) AS most_in_one_file, count(stored.feed) > 0 AS already_stored
FROM sent LEFT JOIN stored USING (feed, hospital_pk, key_date)
GROUP BY feed, hospital_pk, key_date
HAVING feed_rows > 1 OR already_stored
