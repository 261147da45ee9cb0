-- The stored locations, and each new ZIP from its first complete row in either feed.
SELECT zipcode, state, city, NULL::BIGINT AS added_by_load FROM locations
UNION ALL
SELECT zipcode, state, city, load_id
FROM (${checked_feeds}) ANTI JOIN locations USING (zipcode)
WHERE complete AND length(zipcode) = 5
QUALIFY row_number() OVER (PARTITION BY zipcode ORDER BY load_id, record_id) = 1
