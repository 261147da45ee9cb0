-- Quality rows under their stored names and types, dated by their file.
WITH given AS (
    SELECT record_id, load_id,
        CASE WHEN COLUMNS(* EXCLUDE (record_id, load_id, tokens)) NOT IN tokens
        THEN COLUMNS(* EXCLUDE (record_id, load_id, tokens)) END
    FROM (SELECT *, array(${missing_tokens}) AS tokens FROM quality_feed)
), stripped AS (
    SELECT *, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+\z' AS outer_space,
        lower(regexp_replace(emergency_services, outer_space, '', 'g')) AS flag,
        regexp_replace(hospital_overall_rating, outer_space, '', 'g') AS stars,
        coalesce(date_arg, regexp_extract(file_path, '-(\d{4}-\d\d)\.csv\z', 1) || '-15') AS dated
    FROM given LEFT JOIN feed_files USING (load_id)
)
SELECT record_id, load_id, facility_id AS hospital_pk, facility_name AS hospital_name,
    address, city, state, if(length(zip_code) < 5, lpad(zip_code, 5, '0'), zip_code) AS zipcode,
    hospital_type AS type_of_hospital, hospital_ownership AS type_of_ownership,
    CASE flag WHEN 'yes' THEN true WHEN 'no' THEN false END AS emergency_services,
    if(stars IN ('1', '2', '3', '4', '5'), stars, 'Not Available') AS quality_rating,
    CASE WHEN regexp_full_match(dated, '\d{4}-\d{1,2}-\d{1,2}') AND dated NOT LIKE '0000%'
    THEN try_cast(dated AS DATE) END AS date_updated
FROM stripped
