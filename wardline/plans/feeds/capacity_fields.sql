-- Every required field of every capacity row, read as text, as a number and as a date.
WITH fields AS (
    SELECT record_id, load_id, header, header LIKE '%7_day_avg' AS is_measure,
        CASE WHEN raw NOT IN (${missing_tokens}) THEN raw END AS given
    FROM capacity_feed UNPIVOT INCLUDE NULLS (
        raw FOR header IN (COLUMNS(lambda name: name NOT IN ('record_id', 'load_id', 'remarks')))
    )
), typed AS (
    SELECT *,
        CASE WHEN is_measure AND isfinite(try_cast(given AS DOUBLE))
            AND regexp_full_match(given, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(given AS DOUBLE) END AS number,
        CASE WHEN header = 'collection_week' AND given NOT LIKE '0000%'
            AND regexp_full_match(given, '\d{4}-\d{1,2}-\d{1,2}')
        THEN try_cast(given AS DATE) END AS day
    FROM fields
)
SELECT *,
    given IS NOT NULL AND (is_measure OR header = 'collection_week')
        AND number IS NULL AND day IS NULL AS unreadable
FROM typed
