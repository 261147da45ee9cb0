-- Bed totals by state and week over each stored hospital's last valid report.
SELECT state, collection_week, count(*) AS hospitals,
    sum(adult_beds_occupied_avg) AS adult_beds_used, sum(icu_beds_occupied_avg) AS icu_beds_used,
    sum(confirmed_covid_hospitalized_avg) AS covid_beds_used
FROM (${newest_reports}) JOIN hospital USING (hospital_pk) JOIN locations USING (zipcode)
GROUP BY state, collection_week
