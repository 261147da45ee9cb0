-- The first eligible capacity row of each hospital and week that is not stored.
WITH feed AS (${checked_capacity})
SELECT hospital_pk, collection_week, record_id, COLUMNS('_avg')
FROM feed f ANTI JOIN weekly_logs USING (hospital_pk, collection_week)
WHERE is_valid AND (zipcode IN (SELECT zipcode FROM locations) OR load_id >= (
    SELECT min(s.load_id) FROM feed s WHERE s.zipcode = f.zipcode AND s.well_formed AND s.complete
))
QUALIFY row_number() OVER (
    PARTITION BY hospital_pk, collection_week ORDER BY load_id, record_id
) = 1
