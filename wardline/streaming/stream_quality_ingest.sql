-- Each hospital's latest snapshot once the eligible quality rows are appended.
WITH feed AS (${checked_quality}), appended AS (
    SELECT * FROM feed f ANTI JOIN hospital_quality USING (hospital_pk, date_updated)
    WHERE well_formed AND (zipcode IN (SELECT zipcode FROM locations) OR load_id >= (
        SELECT min(s.load_id) FROM feed s
        WHERE s.zipcode = f.zipcode AND s.well_formed AND s.complete
    ))
    QUALIFY row_number() OVER (
        PARTITION BY hospital_pk, date_updated ORDER BY load_id, record_id
    ) = 1
)
SELECT hospital_pk, date_updated, quality_rating, type_of_hospital, type_of_ownership,
    emergency_services, count(*) OVER (PARTITION BY hospital_pk) AS snapshots
FROM (SELECT * FROM hospital_quality UNION ALL BY NAME SELECT * FROM appended)
QUALIFY date_updated = max(date_updated) OVER (PARTITION BY hospital_pk)
