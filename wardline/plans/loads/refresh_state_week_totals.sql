-- Totals by state and week, made afresh from the corrected facts.
SELECT state, collection_week, count(*) AS records,
    sum(adult_beds_occupied_avg) AS adult_beds_used,
    sum(confirmed_covid_hospitalized_avg) AS covid_beds_used,
    count(record_id) > 0 AS refreshed
FROM (${apply_capacity_corrections})
JOIN hospital USING (hospital_pk)
JOIN locations USING (zipcode)
GROUP BY state, collection_week
