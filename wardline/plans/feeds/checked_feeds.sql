-- The checked rows of both feeds.
SELECT 'capacity' AS feed, collection_week AS key_date, * FROM (${checked_capacity})
UNION ALL BY NAME
SELECT 'quality' AS feed, date_updated AS key_date, * FROM (${checked_quality})
