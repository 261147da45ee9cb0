-- What becomes of each capacity row when the whole backlog is one delivery.
WITH feed AS (${checked_capacity}), refused AS (
    SELECT f.*, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN zipcode NOT IN (
            SELECT zipcode FROM locations
            UNION SELECT zipcode FROM feed WHERE well_formed AND complete
        ) THEN 'no_location'
        WHEN rule_name IS NOT NULL THEN rule_name
        WHEN negative THEN 'negative'
        WHEN w.hospital_pk IS NOT NULL THEN 'already_stored'
    END AS reason
    FROM feed f LEFT JOIN weekly_logs w USING (hospital_pk, collection_week)
)
SELECT record_id, load_id, coalesce(reason, if(row_number() OVER claims = 1, 'inserted', 'repeat'))
    AS outcome
FROM refused
WINDOW claims AS (PARTITION BY hospital_pk, collection_week, reason ORDER BY load_id, record_id)
