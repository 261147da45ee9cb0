-- All beds and COVID beds in use per week.
SELECT collection_week,
    sum(adult_beds_occupied_avg + pediatric_beds_occupied_avg + icu_beds_occupied_avg) AS all_beds,
    sum(confirmed_covid_hospitalized_avg) AS covid_beds
FROM weekly_logs GROUP BY ALL ORDER BY ALL
