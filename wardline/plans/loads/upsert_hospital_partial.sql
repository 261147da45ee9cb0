-- The hospitals after the quality files have overwritten their names, addresses and ZIPs.
WITH sent AS (
    SELECT hospital_pk, d.hospital_name, d.address, h.longitude, h.latitude, h.fips_code, d.zipcode
    FROM (${deciding_rows}) d LEFT JOIN hospital h USING (hospital_pk)
    WHERE feed = 'quality'
), merged AS (
    SELECT * FROM sent UNION ALL SELECT * FROM hospital ANTI JOIN sent USING (hospital_pk)
)
SELECT m.*, CASE
    WHEN h.hospital_pk IS NULL THEN 'inserted'
    WHEN m IS DISTINCT FROM h THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM merged m LEFT JOIN hospital h ON h.hospital_pk = m.hospital_pk
