-- uses: verdicts
SELECT row_id, mrn, appointment_facility_name, wrong_site AS "delete"
FROM verdicts
WHERE facility = 'named_site'
