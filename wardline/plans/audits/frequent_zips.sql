-- The ZIPs on at least 0.2% of the capacity rows that have one.
SELECT zipcode, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM (${clean_capacity})
WHERE zipcode IS NOT NULL
GROUP BY zipcode
QUALIFY estimated_rows * 500 >= total_rows
