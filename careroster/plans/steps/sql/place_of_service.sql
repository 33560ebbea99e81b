-- uses: verdicts
SELECT row_id, mrn, appointment_facility_pos, wrong_site AS "delete"
FROM verdicts
WHERE facility = 'office_visit'
