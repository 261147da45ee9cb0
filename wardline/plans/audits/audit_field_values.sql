-- Every feed value that the store would refuse.
WITH fields AS (${capacity_fields}), feeds AS (${checked_feeds}), stored (header, name) AS (
    VALUES ('collection_week', 'collection_week'),
        ('all_adult_hospital_beds_7_day_avg', 'adult_beds_available_avg'),
        ('all_pediatric_inpatient_beds_7_day_avg', 'pediatric_beds_available_avg'),
        ('all_adult_hospital_inpatient_bed_occupied_7_day_avg', 'adult_beds_occupied_avg'),
        ('all_pediatric_inpatient_bed_occupied_7_day_avg', 'pediatric_beds_occupied_avg'),
        ('total_icu_beds_7_day_avg', 'icu_beds_available_avg'),
        ('icu_beds_used_7_day_avg', 'icu_beds_occupied_avg'),
        ('inpatient_beds_used_covid_7_day_avg', 'confirmed_covid_hospitalized_avg'),
        ('staffed_icu_adult_patients_confirmed_covid_7_day_avg', 'confirmed_covid_icu_avg')
), findings AS (
    SELECT 'capacity' AS feed, record_id, name AS column_name, load_id, CASE
        WHEN unreadable THEN 'unreadable'
        WHEN given IS NULL AND NOT is_measure THEN 'missing'
        WHEN number < 0 AND number <> -999999 THEN 'negative'
    END AS problem
    FROM fields JOIN stored USING (header)
    UNION ALL
    SELECT feed, record_id,
        unnest(['hospital_pk', 'hospital_name', 'zipcode', 'fips_code', 'date_updated']), load_id,
        unnest([
            CASE WHEN hospital_pk IS NULL THEN 'missing' END,
            CASE WHEN hospital_name IS NULL THEN 'missing' END,
            CASE WHEN zipcode IS NULL THEN 'missing' WHEN length(zipcode) > 5 THEN 'too_long' END,
            CASE WHEN length(fips_code) > 5 THEN 'too_long' END,
            CASE WHEN feed = 'quality' AND date_updated IS NULL
            THEN if(date_arg IS NULL, 'missing', 'unreadable') END
        ])
    FROM feeds LEFT JOIN (SELECT load_id, date_arg FROM feed_files) USING (load_id)
)
SELECT * FROM findings WHERE problem IS NOT NULL
