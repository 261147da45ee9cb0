-- The ZIPs with more than one (state, city), in the feeds or in the store.
WITH variants AS (
    SELECT zipcode, state, city, count(record_id) AS sent
    FROM (SELECT * FROM (${checked_feeds}) WHERE complete UNION ALL BY NAME SELECT * FROM locations)
    GROUP BY zipcode, state, city
)
SELECT zipcode, count(*) OVER zip AS variants, (sum(sent) OVER zip)::BIGINT AS feed_rows,
    v.state AS top_state, v.city AS top_city, sent AS top_rows,
    l.state AS stored_state, l.city AS stored_city
FROM variants v LEFT JOIN locations l USING (zipcode)
WINDOW zip AS (PARTITION BY zipcode)
QUALIFY count(*) OVER zip > 1 AND row_number() OVER (zip ORDER BY sent DESC, v.state, v.city) = 1
