-- The newest week's facts in the state with the most hospitals.
SELECT hospital_pk, hospital_name, city, state, collection_week, COLUMNS('_avg')
FROM (${placed_facts})
WHERE collection_week = (${newest_week}) AND state = (
    SELECT state FROM hospital JOIN locations USING (zipcode)
    GROUP BY state ORDER BY count(*) DESC, state LIMIT 1
)
