-- Which feeds know each hospital, and whether they agree.
WITH deciding AS (${deciding_rows})
SELECT hospital_pk,
    if(c.feed IS NULL OR q.feed IS NULL, coalesce(c.feed, q.feed) || '_only', 'both') AS presence,
    c.hospital_name AS capacity_name, q.hospital_name AS quality_name,
    c.hospital_name = q.hospital_name AS same_name,
    CASE WHEN presence = 'both' THEN c.address IS NOT DISTINCT FROM q.address END AS same_address,
    c.zipcode = q.zipcode AS same_zip
FROM (SELECT * FROM deciding WHERE feed = 'capacity') c
FULL JOIN (SELECT * FROM deciding WHERE feed = 'quality') q USING (hospital_pk)
