-- Adult bed counts more than three times off the hospital's lower median.
WITH usual AS (
    SELECT hospital_pk,
        list_sort(list(adult_beds_available_avg))[(count(*) + 1) // 2] AS usual_beds
    FROM weekly_logs WHERE adult_beds_available_avg > 0
    GROUP BY hospital_pk HAVING count(*) >= 5
)
SELECT hospital_pk, collection_week, adult_beds_available_avg AS reported_beds, usual_beds,
    if(reported_beds > usual_beds, 'high', 'low') AS direction
FROM weekly_logs JOIN usual USING (hospital_pk)
WHERE reported_beds > 0 AND (reported_beds > 3 * usual_beds OR reported_beds * 3 < usual_beds)
