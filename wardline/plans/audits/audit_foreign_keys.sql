-- The ZIPs and hospitals that rows name but the store lacks.
WITH feeds AS (${checked_feeds}), zips AS (
    SELECT 'hospital' AS child, zipcode FROM hospital
    UNION ALL SELECT feed || '_feed', zipcode FROM feeds WHERE zipcode IS NOT NULL
), keys AS (
    SELECT 'weekly_logs' AS child, hospital_pk FROM weekly_logs
    UNION ALL SELECT 'hospital_quality', hospital_pk FROM hospital_quality
    UNION ALL SELECT feed || '_feed', hospital_pk FROM feeds WHERE hospital_pk IS NOT NULL
)
SELECT child AS child_table, 'locations' AS parent_table, zipcode AS key_value,
    count(*) AS child_rows,
    zipcode IN (SELECT zipcode FROM feeds WHERE well_formed AND complete) AS resolvable
FROM zips ANTI JOIN locations USING (zipcode)
GROUP BY child, zipcode
UNION ALL
SELECT child, 'hospital', hospital_pk, count(*),
    hospital_pk IN (SELECT hospital_pk FROM feeds WHERE well_formed)
FROM keys ANTI JOIN hospital USING (hospital_pk)
GROUP BY child, hospital_pk
