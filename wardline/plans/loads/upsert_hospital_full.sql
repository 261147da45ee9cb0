-- The hospitals after the capacity files have overwritten all their attributes.
WITH sent AS (
    SELECT hospital_pk, hospital_name, address, longitude, latitude, fips_code, zipcode
    FROM (${deciding_rows}) WHERE feed = 'capacity'
), merged AS (
    SELECT * FROM sent UNION ALL SELECT * FROM hospital ANTI JOIN sent USING (hospital_pk)
)
SELECT m.*, CASE
    WHEN h.hospital_pk IS NULL THEN 'inserted'
    WHEN m IS DISTINCT FROM h THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM merged m LEFT JOIN hospital h ON h.hospital_pk = m.hospital_pk
