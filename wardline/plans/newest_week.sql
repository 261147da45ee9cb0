-- The week that reports select by default.
SELECT max(collection_week) FROM weekly_logs
