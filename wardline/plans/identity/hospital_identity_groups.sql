-- The hospitals that shared names or addresses connect within a ZIP.
WITH RECURSIVE named AS (${normalized_hospitals}), links AS (
    SELECT a.hospital_pk AS here, b.hospital_pk AS there
    FROM named a JOIN named b ON a.zipcode = b.zipcode
    WHERE nullif(a.hospital_name, '') = b.hospital_name OR nullif(a.address, '') = b.address
), reach (hospital_pk, reached) AS (
    SELECT hospital_pk, hospital_pk FROM hospital
    UNION
    SELECT hospital_pk, there FROM reach JOIN links ON here = reached
)
SELECT hospital_pk, min(reached) AS group_pk, count(*) AS group_size FROM reach GROUP BY hospital_pk
