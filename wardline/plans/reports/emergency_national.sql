-- National beds in use by bed type, with and without emergency services.
SELECT emergency_group, bed_type, coalesce(sum(beds), 0) AS beds_in_use
FROM (
    SELECT emergency_group, unnest(['Adult', 'Pediatric', 'ICU']) AS bed_type,
        unnest([1, 2, 3]) AS turn,
        unnest([adult_beds_in_use, pediatric_beds_in_use, icu_beds_in_use]) AS beds
    FROM (${beds_by_emergency_services})
)
WHERE emergency_group IS NOT NULL
GROUP BY emergency_group, bed_type, turn
ORDER BY turn, emergency_group
