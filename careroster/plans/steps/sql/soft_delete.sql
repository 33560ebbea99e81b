-- uses: verdicts
SELECT row_id, mrn, primary_insurance, secondary_insurance, appointment_facility_pos,
    bad_primary OR bad_secondary OR wrong_site AS "delete"
FROM verdicts
WHERE facility = 'office_visit'
