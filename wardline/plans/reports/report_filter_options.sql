-- The weeks and states that a reader can select.
SELECT 'week' AS filter_name, collection_week::TEXT AS option_value,
    (row_number() OVER (ORDER BY collection_week DESC))::INT AS list_position,
    list_position = 1 AS is_default
FROM weekly_logs GROUP BY collection_week
UNION ALL
SELECT 'state', state, (row_number() OVER (ORDER BY state))::INT, false
FROM locations GROUP BY state
