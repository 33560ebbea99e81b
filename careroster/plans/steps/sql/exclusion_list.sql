-- uses: verdicts
SELECT row_id, mrn, excluded AS "delete" FROM verdicts WHERE facility = 'office_visit'
