-- Every hospital with its place and latest snapshot.
SELECT hospital_pk, hospital_name, address, zipcode, city, state, date_updated, quality_rating,
    type_of_hospital, type_of_ownership, emergency_services
FROM hospital
LEFT JOIN locations USING (zipcode)
LEFT JOIN (${latest_snapshots}) USING (hospital_pk)
