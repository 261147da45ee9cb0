-- The facts that reach a location, with their hospital and its place.
SELECT * FROM weekly_logs JOIN hospital USING (hospital_pk) JOIN locations USING (zipcode)
