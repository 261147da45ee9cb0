-- The hospitals after both feeds, each having overwritten its own columns.
WITH versions AS (
    SELECT * FROM (${deciding_rows}) UNION ALL BY NAME SELECT *, 'stored' AS feed FROM hospital
), identities AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY load_id DESC NULLS LAST) = 1
), sites AS (
    SELECT * FROM versions WHERE feed <> 'quality'
    QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY load_id DESC NULLS LAST) = 1
)
SELECT hospital_pk, i.hospital_name, i.address, s.longitude, s.latitude, s.fips_code, i.zipcode,
    i.load_id AS last_load
FROM identities i LEFT JOIN sites s USING (hospital_pk)
