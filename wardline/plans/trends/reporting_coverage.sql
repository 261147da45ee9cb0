-- The share of each state's known reporters that reported in each week.
SELECT state, collection_week, count(*) AS expected, count(*) FILTER (reported) AS reporting,
    count(*) FILTER (collection_week = first_week) AS first_time,
    count(adult_beds_occupied_avg + pediatric_beds_occupied_avg + icu_beds_occupied_avg)
        AS with_totals,
    reporting / expected AS coverage
FROM (${expected_weeks}) JOIN hospital USING (hospital_pk) JOIN locations USING (zipcode)
GROUP BY state, collection_week
