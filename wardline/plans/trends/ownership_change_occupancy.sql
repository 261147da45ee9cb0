-- Adult occupancy in the 56 days before and after each change of ownership.
WITH changes AS (
    SELECT hospital_pk, date_updated AS changed_on,
        lag(type_of_ownership) OVER (PARTITION BY hospital_pk ORDER BY date_updated)
            AS from_ownership,
        type_of_ownership AS to_ownership
    FROM hospital_quality WHERE type_of_ownership IS NOT NULL
    QUALIFY from_ownership <> to_ownership
)
SELECT changes.*,
    count(adult) FILTER (changed_on - collection_week BETWEEN 1 AND 56) AS weeks_before,
    count(adult) FILTER (collection_week - changed_on BETWEEN 0 AND 55) AS weeks_after,
    avg(adult) FILTER (changed_on - collection_week BETWEEN 1 AND 56) AS occupancy_before,
    avg(adult) FILTER (collection_week - changed_on BETWEEN 0 AND 55) AS occupancy_after
FROM changes LEFT JOIN (${fact_occupancies}) USING (hospital_pk)
GROUP BY ALL
