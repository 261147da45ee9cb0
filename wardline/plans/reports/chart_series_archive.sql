-- Both charts' series for every week.
SELECT 'occupancy' AS chart, collection_week, quality_rating,
    unnest(['adult', 'pediatric', 'icu', 'total']) AS bed_type,
    unnest([adult, pediatric, icu, total]) AS value
FROM (${weekly_occupancy_by_rating})
UNION ALL
SELECT 'beds_used', collection_week, NULL, bed_type, beds_used FROM (${beds_used_long})
