-- Every number of the newest week's report.
WITH reports (report, key_1, key_2, numbers) AS (
    SELECT 'weekly_records_summary', collection_week::TEXT, NULL::TEXT,
        MAP {'records_loaded': records_loaded::DOUBLE}
    FROM (${weekly_records_summary})
    UNION ALL
    SELECT 'bed_summary_5_weeks', state, week::TEXT,
        struct_pack(*COLUMNS('_beds_'))::MAP(TEXT, DOUBLE)
    FROM (${bed_summary_5_weeks})
    UNION ALL
    SELECT 'beds_fraction_by_quality', quality_rating, NULL,
        struct_pack(adult, pediatric, icu, total, num_hospitals)::MAP(TEXT, DOUBLE)
    FROM (${beds_fraction_by_quality})
    UNION ALL
    SELECT 'beds_used_over_time', collection_week::TEXT, NULL,
        struct_pack(all_beds, covid_beds)::MAP(TEXT, DOUBLE)
    FROM (${beds_used_over_time})
    UNION ALL
    SELECT 'avg_quality_by_state', state, NULL,
        struct_pack(avg_quality_rating, num_hospitals_rated, total_hospitals)::MAP(TEXT, DOUBLE)
    FROM (${avg_quality_by_state})
    UNION ALL
    SELECT 'covid_by_ownership', collection_week::TEXT, type_of_ownership,
        MAP {'covid_cases': covid_cases}
    FROM (${covid_by_ownership})
    UNION ALL
    SELECT 'beds_by_emergency_services', state, emergency_group,
        struct_pack(*COLUMNS('_in_use'))::MAP(TEXT, DOUBLE)
    FROM (${beds_by_emergency_services})
    UNION ALL
    SELECT 'emergency_national', emergency_group, bed_type, MAP {'beds_in_use': beds_in_use}
    FROM (${emergency_national})
)
SELECT report, key_1, key_2, unnest(map_keys(numbers)) AS measure,
    unnest(map_values(numbers)) AS value
FROM reports
