-- Weekly bed use by county, state and nation.
SELECT collection_week,
    CASE grouping(state, fips_code) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'nation' END
        AS geo_level,
    state, fips_code, count(*) AS hospitals, sum(adult_beds_occupied_avg) AS adult_beds_used,
    sum(icu_beds_available_avg) AS icu_beds_available, sum(icu_beds_occupied_avg) AS icu_beds_used,
    sum(confirmed_covid_hospitalized_avg) AS covid_beds_used
FROM (${placed_facts})
GROUP BY collection_week, ROLLUP (state, fips_code)
