-- Whether each capacity row passes the rules, and the two sides of the first that it fails.
SELECT record_id, rule_name IS NULL AS accepted, rule_name,
    CASE rule_name
        WHEN 'icu' THEN icu_beds_occupied_avg
        WHEN 'adult' THEN adult_beds_occupied_avg
        WHEN 'pediatric' THEN pediatric_beds_occupied_avg
        WHEN 'covid' THEN confirmed_covid_icu_avg
    END AS found_value,
    CASE rule_name
        WHEN 'icu' THEN icu_beds_available_avg
        WHEN 'adult' THEN adult_beds_available_avg
        WHEN 'pediatric' THEN pediatric_beds_available_avg
        WHEN 'covid' THEN confirmed_covid_hospitalized_avg
    END AS limit_value
FROM (${checked_capacity})
