-- Beds in use per week in long form.
SELECT collection_week, unnest(['all', 'covid']) AS bed_type,
    unnest([all_beds, covid_beds]) AS beds_used
FROM (${beds_used_over_time})
ORDER BY bed_type, collection_week
