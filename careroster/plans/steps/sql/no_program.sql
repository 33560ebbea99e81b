-- uses: verdicts
SELECT row_id, mrn, ccm_qualified, rpm_qualified, no_program AS "delete"
FROM verdicts
WHERE facility = 'office_visit'
