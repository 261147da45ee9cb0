-- The mean latest rating per state.
SELECT state, avg(stars) AS avg_quality_rating, count(stars) AS num_hospitals_rated,
    count(*) AS total_hospitals
FROM (SELECT *, try_cast(quality_rating AS INT) AS stars FROM (${hospital_directory}))
WHERE state IS NOT NULL AND date_updated IS NOT NULL
GROUP BY state
ORDER BY 2 DESC NULLS LAST, 1
