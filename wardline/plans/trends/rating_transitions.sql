-- Moves between ratings from each snapshot to the same hospital's next.
SELECT later.date_updated, earlier.quality_rating AS from_rating, later.quality_rating AS to_rating,
    count(*) AS hospitals,
    count(*) / sum(count(*)) OVER (PARTITION BY later.date_updated, from_rating) AS share
FROM hospital_quality later
ASOF JOIN hospital_quality earlier
    ON earlier.hospital_pk = later.hospital_pk AND later.date_updated > earlier.date_updated
GROUP BY later.date_updated, from_rating, to_rating
