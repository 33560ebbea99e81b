-- uses: rosters, insurance_checks
SELECT row_id, mrn, secondary_insurance, denied_secondary AS "delete"
FROM rosters JOIN insurance_checks USING (facility, row_id)
WHERE facility = 'office_visit' AND profile = 'office_visit'
