-- Cleaned capacity rows with the first rule that each fails, and what else is wrong with it.
SELECT *,
    CASE
        WHEN icu_beds_occupied_avg > icu_beds_available_avg THEN 'icu'
        WHEN adult_beds_occupied_avg > adult_beds_available_avg THEN 'adult'
        WHEN pediatric_beds_occupied_avg > pediatric_beds_available_avg THEN 'pediatric'
        WHEN confirmed_covid_icu_avg > confirmed_covid_hospitalized_avg THEN 'covid'
    END AS rule_name,
    coalesce(least(*COLUMNS('_avg')) < 0, false) AS negative,
    hospital_pk IS NOT NULL AND hospital_name IS NOT NULL AND zipcode IS NOT NULL
        AND collection_week IS NOT NULL AND length(zipcode) <= 5
        AND coalesce(length(fips_code), 0) <= 5 AND NOT unreadable AS well_formed,
    zipcode IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AS complete,
    well_formed AND rule_name IS NULL AND NOT negative AS is_valid
FROM (${clean_capacity})
