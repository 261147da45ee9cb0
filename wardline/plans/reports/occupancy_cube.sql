-- Pooled occupancy for every subset of three hospital attributes.
SELECT grouping(type_of_hospital) = 0 AS by_type, grouping(type_of_ownership) = 0 AS by_ownership,
    grouping(emergency_services) = 0 AS by_emergency,
    type_of_hospital, type_of_ownership, emergency_services,
    count(*) AS facts, count(DISTINCT hospital_pk) AS hospitals,
    sum(adult_beds_occupied_avg) FILTER (adult_beds_available_avg IS NOT NULL) / nullif(
        sum(adult_beds_available_avg) FILTER (adult_beds_occupied_avg IS NOT NULL), 0
    ) AS adult_occupancy,
    sum(icu_beds_occupied_avg) FILTER (icu_beds_available_avg IS NOT NULL) / nullif(
        sum(icu_beds_available_avg) FILTER (icu_beds_occupied_avg IS NOT NULL), 0
    ) AS icu_occupancy
FROM weekly_logs JOIN (${latest_snapshots}) USING (hospital_pk)
GROUP BY CUBE (type_of_hospital, type_of_ownership, emergency_services)
HAVING facts > 0
