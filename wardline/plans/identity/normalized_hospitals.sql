-- Names and addresses with capitals for a to z and single inner spaces.
SELECT hospital_pk, zipcode, trim(regexp_replace(translate(
    COLUMNS(['hospital_name', 'address']),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
), '[ \t\r\n]+', ' ', 'g'), ' ')
FROM hospital
