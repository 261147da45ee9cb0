-- Weekly occupancy by the rating in force in that week.
SELECT collection_week, q.quality_rating, count(*) AS num_hospitals,
    avg(adult) AS adult, avg(icu) AS icu,
    count(l.quality_rating) FILTER (l.quality_rating IS DISTINCT FROM q.quality_rating) AS rerated
FROM (${fact_occupancies}) f
ASOF LEFT JOIN hospital_quality q
    ON q.hospital_pk = f.hospital_pk AND f.collection_week >= q.date_updated
LEFT JOIN (${latest_snapshots}) l ON l.hospital_pk = f.hospital_pk
GROUP BY collection_week, q.quality_rating
