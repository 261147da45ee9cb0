-- Beds in use in the newest week by state and emergency service.
SELECT state, CASE emergency_services WHEN true THEN 'Yes' WHEN false THEN 'No' END
        AS emergency_group,
    sum(COLUMNS('(.*)_beds_occupied_avg')) AS '\1_beds_in_use',
    sum(confirmed_covid_hospitalized_avg) AS covid_beds_in_use
FROM (${placed_facts}) JOIN (${latest_snapshots}) USING (hospital_pk)
WHERE collection_week = (${newest_week})
GROUP BY state, emergency_group
ORDER BY state, emergency_group DESC NULLS FIRST
