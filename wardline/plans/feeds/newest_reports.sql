-- Per stored hospital and week, the last valid capacity row.
SELECT hospital_pk, collection_week, record_id, COLUMNS('_avg') FROM (${checked_capacity})
WHERE is_valid AND hospital_pk IN (SELECT hospital_pk FROM hospital)
QUALIFY row_number() OVER (
    PARTITION BY hospital_pk, collection_week ORDER BY load_id DESC, record_id DESC
) = 1
