-- Mean occupancy by latest rating in the newest week.
SELECT * EXCLUDE (collection_week) FROM (${weekly_occupancy_by_rating})
WHERE collection_week = (${newest_week})
ORDER BY quality_rating
