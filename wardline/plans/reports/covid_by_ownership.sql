-- COVID inpatients by week and latest ownership.
SELECT collection_week, type_of_ownership, sum(confirmed_covid_hospitalized_avg) AS covid_cases
FROM weekly_logs JOIN (${latest_snapshots}) USING (hospital_pk)
GROUP BY ALL
ORDER BY 1, 2 NULLS LAST
