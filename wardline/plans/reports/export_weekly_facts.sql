-- Every fact with its hospital, place and latest quality.
SELECT w.*, hospital_name, fips_code, zipcode, city, state,
    quality_rating, type_of_ownership, emergency_services
FROM weekly_logs w
LEFT JOIN hospital USING (hospital_pk)
LEFT JOIN locations USING (zipcode)
LEFT JOIN (${latest_snapshots}) USING (hospital_pk)
