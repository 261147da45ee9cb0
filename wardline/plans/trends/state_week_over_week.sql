-- COVID inpatients against the loaded week before, over the hospitals that gave both.
WITH weeks AS (
    SELECT collection_week, lag(collection_week) OVER (ORDER BY collection_week) AS previous_week
    FROM weekly_logs GROUP BY collection_week
)
SELECT state, f.collection_week, previous_week, count(*) AS hospitals,
    sum(f.confirmed_covid_hospitalized_avg) AS covid_now,
    sum(p.confirmed_covid_hospitalized_avg) AS covid_before,
    covid_now / nullif(covid_before, 0) AS growth
FROM (${placed_facts}) f
JOIN weeks USING (collection_week)
JOIN weekly_logs p ON p.hospital_pk = f.hospital_pk AND p.collection_week = previous_week
WHERE f.confirmed_covid_hospitalized_avg + p.confirmed_covid_hospitalized_avg IS NOT NULL
GROUP BY state, f.collection_week, previous_week
