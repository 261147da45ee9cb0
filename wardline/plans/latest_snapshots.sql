-- Each hospital's newest snapshot.
SELECT * FROM hospital_quality
QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY date_updated DESC) = 1
