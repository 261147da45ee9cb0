-- The messages of each capacity file, taken alone against the stored locations.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY record_id) AS src_row
    FROM (${checked_capacity})
    QUALIFY well_formed
), firsts AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (PARTITION BY load_id, hospital_pk ORDER BY src_row) = 1
), supplied AS (
    SELECT * FROM numbered WHERE complete
    QUALIFY row_number() OVER (PARTITION BY load_id, zipcode ORDER BY src_row) = 1
), labels AS (
    SELECT f.load_id, f.hospital_pk, coalesce(
        f.hospital_name || ' | ' || coalesce(f.address, 'None') || ' | ' || coalesce(l.city, s.city)
            || ', ' || coalesce(l.state, s.state) || ' ' || f.zipcode || ' | pk=' || f.hospital_pk,
        '[unknown hospital pk=' || f.hospital_pk || ']'
    ) AS label
    FROM firsts f
    LEFT JOIN locations l ON l.zipcode = f.zipcode
    LEFT JOIN supplied s ON s.load_id = f.load_id AND s.zipcode = f.zipcode
), reasons (rule_name, reason) AS (
    VALUES ('icu', 'ICU occupied > available'), ('adult', 'Adult beds occupied > available'),
        ('pediatric', 'Pediatric beds occupied > available'),
        ('covid', 'COVID ICU > COVID hospitalized')
)
SELECT load_id, 1 AS stage, min(src_row) AS src_row,
    'Skipped row ' || min(src_row) || ': zipcode=' || zipcode || ', state='
        || coalesce(state, 'None') || ', city=' || coalesce(city, 'None') || ' (missing value)'
        AS message
FROM numbered ANTI JOIN locations USING (zipcode)
WHERE NOT complete
GROUP BY load_id, zipcode, state, city
UNION ALL
SELECT load_id, 2, src_row,
    '[SKIP ROW ' || src_row || '] ' || reason || ' for ' || label
        || ' (' || found_value || ' > ' || limit_value || ')'
FROM numbered
JOIN reasons USING (rule_name)
JOIN labels USING (load_id, hospital_pk)
JOIN (${split_capacity_rejects}) USING (record_id)
