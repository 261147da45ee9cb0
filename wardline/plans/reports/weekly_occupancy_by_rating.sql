-- Mean occupancy by week and latest rating.
SELECT collection_week, quality_rating, avg(COLUMNS(['adult', 'pediatric', 'icu', 'total'])),
    count(*) AS num_hospitals
FROM (${fact_occupancies}) JOIN (${latest_snapshots}) USING (hospital_pk)
GROUP BY collection_week, quality_rating
