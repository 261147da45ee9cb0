-- Per capacity file, the stored hospitals that its first row for them would change.
WITH firsts AS (
    SELECT * FROM (${checked_capacity}) WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY load_id, hospital_pk ORDER BY record_id) = 1
)
SELECT load_id, hospital_pk,
    flatten([
        if(f.hospital_name IS DISTINCT FROM h.hospital_name, ['hospital_name'], []),
        if(f.address IS DISTINCT FROM h.address, ['address'], []),
        if(f.longitude IS DISTINCT FROM h.longitude, ['longitude'], []),
        if(f.latitude IS DISTINCT FROM h.latitude, ['latitude'], []),
        if(f.fips_code IS DISTINCT FROM h.fips_code, ['fips_code'], []),
        if(f.zipcode IS DISTINCT FROM h.zipcode, ['zipcode'], [])
    ]) AS changed_columns,
    (f.address IS NULL AND h.address IS NOT NULL)
        OR (f.longitude IS NULL AND h.longitude IS NOT NULL)
        OR (f.latitude IS NULL AND h.latitude IS NOT NULL)
        OR (f.fips_code IS NULL AND h.fips_code IS NOT NULL) AS erases_value
FROM firsts f JOIN hospital h USING (hospital_pk)
WHERE len(changed_columns) > 0
