-- Valid capacity rows paired with the same hospital's snapshots of the 90 days before.
SELECT c.record_id AS capacity_record_id, q.record_id AS quality_record_id, hospital_pk,
    collection_week, date_updated, quality_rating,
    adult_beds_occupied_avg / nullif(adult_beds_available_avg, 0) AS adult_occupancy
FROM (${checked_capacity}) c JOIN (${checked_quality}) q USING (hospital_pk)
WHERE c.is_valid AND q.well_formed AND collection_week - date_updated BETWEEN 0 AND 90
