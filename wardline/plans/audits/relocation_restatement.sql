-- The hospitals and facts that the capacity files would move from one state to another.
SELECT origin.state AS from_state, destination.state AS to_state,
    count(DISTINCT h.hospital_pk) AS hospitals, count(w.hospital_pk) AS facts,
    sum(w.adult_beds_occupied_avg) AS adult_bed_weeks,
    sum(w.confirmed_covid_hospitalized_avg) AS covid_bed_weeks
FROM hospital h
JOIN (${deciding_rows}) d ON d.hospital_pk = h.hospital_pk AND d.feed = 'capacity'
JOIN locations origin ON origin.zipcode = h.zipcode
JOIN locations destination ON destination.zipcode = d.zipcode
LEFT JOIN weekly_logs w ON w.hospital_pk = h.hospital_pk
WHERE origin.state <> destination.state
GROUP BY from_state, to_state
