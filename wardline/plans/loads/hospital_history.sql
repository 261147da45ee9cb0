-- Every version of each hospital's name, address and ZIP.
WITH observations AS (
    SELECT hospital_pk, hospital_name, address, zipcode, NULL::BIGINT AS load_id FROM hospital
    UNION ALL
    SELECT hospital_pk, hospital_name, address, zipcode, load_id FROM (${checked_feeds})
    WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY hospital_pk, load_id ORDER BY record_id) = 1
), openings AS (
    SELECT * FROM observations
    QUALIFY [hospital_name, address, zipcode]
        IS DISTINCT FROM lag([hospital_name, address, zipcode])
        OVER (PARTITION BY hospital_pk ORDER BY load_id NULLS FIRST)
)
SELECT hospital_pk, (row_number() OVER arrival)::INT AS version, hospital_name, address, zipcode,
    load_id AS from_load, lead(load_id) OVER arrival AS to_load, to_load IS NULL AS is_current
FROM openings
WINDOW arrival AS (PARTITION BY hospital_pk ORDER BY load_id NULLS FIRST)
