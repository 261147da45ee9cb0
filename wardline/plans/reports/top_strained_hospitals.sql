-- The five fullest ICUs per state and week.
SELECT state, collection_week, (row_number() OVER fullest)::INT AS place,
    hospital_pk, hospital_name, icu AS icu_occupancy
FROM (${fact_occupancies}) JOIN hospital USING (hospital_pk) JOIN locations USING (zipcode)
WHERE icu IS NOT NULL
WINDOW fullest AS (
    PARTITION BY state, collection_week ORDER BY icu DESC, icu_beds_available_avg DESC, hospital_pk
)
QUALIFY place <= 5
