-- Cleaned quality rows, and whether each is well-formed and has a complete place.
SELECT *,
    hospital_pk IS NOT NULL AND hospital_name IS NOT NULL AND zipcode IS NOT NULL
        AND date_updated IS NOT NULL AND length(zipcode) <= 5 AS well_formed,
    zipcode IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AS complete
FROM (${clean_quality})
