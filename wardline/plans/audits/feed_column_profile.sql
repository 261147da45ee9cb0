-- Counts and extremes for each required column of each capacity file.
SELECT load_id, header AS column_name, count(*) AS row_count,
    count(*) FILTER (given IS NULL) AS missing,
    count(*) FILTER (number = -999999) AS suppressed,
    count(*) FILTER (unreadable) AS unreadable,
    count(DISTINCT given) AS distinct_values,
    min(nullif(number, -999999)) AS min_value, max(nullif(number, -999999)) AS max_value
FROM (${capacity_fields})
GROUP BY load_id, header
