-- Each hospital's series with its last known values carried forward.
SELECT hospital_pk, collection_week, reported,
    last_value(adult_beds_occupied_avg IGNORE NULLS) OVER past AS adult_beds_used,
    last_value(icu_beds_occupied_avg IGNORE NULLS) OVER past AS icu_beds_used,
    last_value(confirmed_covid_hospitalized_avg IGNORE NULLS) OVER past AS covid_beds_used,
    (
        collection_week
        - max(collection_week) FILTER (adult_beds_occupied_avg IS NOT NULL) OVER past
    )::INT AS adult_age_days
FROM (${expected_weeks})
WHERE collection_week <= last_week
WINDOW past AS (PARTITION BY hospital_pk ORDER BY collection_week)
