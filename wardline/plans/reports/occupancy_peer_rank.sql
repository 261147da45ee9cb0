-- Each fact's adult occupancy among the hospitals of its type in that week.
SELECT hospital_pk, collection_week, type_of_hospital, adult AS adult_occupancy,
    count(*) OVER peer_group AS peers,
    cume_dist() OVER (peer_group ORDER BY adult) AS share_at_or_below,
    median(adult) OVER peer_group AS peer_median
FROM (${fact_occupancies}) JOIN (${latest_snapshots}) USING (hospital_pk)
WHERE adult IS NOT NULL
WINDOW peer_group AS (PARTITION BY collection_week, type_of_hospital)
