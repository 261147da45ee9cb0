-- The newest week's facts whose hospital has both coordinates.
SELECT * FROM (${fact_occupancies}) JOIN hospital USING (hospital_pk)
WHERE collection_week = (${newest_week}) AND abs(longitude) <= 180 AND abs(latitude) <= 90
