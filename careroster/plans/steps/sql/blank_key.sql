-- uses: verdicts
SELECT row_id, mrn, blank_mrn AS "delete" FROM verdicts WHERE facility = 'office_visit'
