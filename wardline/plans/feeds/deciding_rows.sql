-- Per feed and hospital, its first well-formed row in the last file that has one.
SELECT * FROM (${checked_feeds})
WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY feed, hospital_pk ORDER BY load_id DESC, record_id) = 1
