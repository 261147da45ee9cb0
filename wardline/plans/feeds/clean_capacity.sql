-- Capacity rows under their stored names and types.
WITH records AS (
    SELECT record_id, load_id, max(day) AS week, bool_or(unreadable) AS unreadable,
        map_from_entries(list((header, given))) AS texts,
        map_from_entries(list((header, nullif(number, -999999)))) AS numbers
    FROM (${capacity_fields})
    GROUP BY record_id, load_id
), parts AS (
    SELECT *, texts['zip'] AS zip, regexp_replace(texts['fips_code'], '\.0\z', '') AS fips,
        regexp_extract(
            texts['geocoded_hospital_address'],
            '^POINT \(([-+.\deE]+) ([-+.\deE]+)\)\z',
            ['x', 'y']
        ) AS point,
        try_cast(point['x'] AS DOUBLE) AS x, try_cast(point['y'] AS DOUBLE) AS y
    FROM records
)
SELECT record_id, load_id, texts['hospital_pk'] AS hospital_pk, texts['state'] AS state,
    texts['hospital_name'] AS hospital_name, texts['address'] AS address, texts['city'] AS city,
    if(length(zip) BETWEEN 1 AND 4, lpad(zip, 5, '0'), zip) AS zipcode,
    if(length(fips) BETWEEN 1 AND 4, lpad(fips, 5, '0'), fips) AS fips_code,
    CASE WHEN isfinite(x) AND isfinite(y) THEN x END AS longitude,
    CASE WHEN isfinite(x) AND isfinite(y) THEN y END AS latitude,
    week AS collection_week,
    numbers['all_adult_hospital_beds_7_day_avg'] AS adult_beds_available_avg,
    numbers['all_pediatric_inpatient_beds_7_day_avg'] AS pediatric_beds_available_avg,
    numbers['all_adult_hospital_inpatient_bed_occupied_7_day_avg'] AS adult_beds_occupied_avg,
    numbers['all_pediatric_inpatient_bed_occupied_7_day_avg'] AS pediatric_beds_occupied_avg,
    numbers['total_icu_beds_7_day_avg'] AS icu_beds_available_avg,
    numbers['icu_beds_used_7_day_avg'] AS icu_beds_occupied_avg,
    numbers['inpatient_beds_used_covid_7_day_avg'] AS confirmed_covid_hospitalized_avg,
    numbers['staffed_icu_adult_patients_confirmed_covid_7_day_avg'] AS confirmed_covid_icu_avg,
    unreadable
FROM parts
