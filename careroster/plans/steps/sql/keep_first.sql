-- uses: verdicts
SELECT row_id, mrn, duplicate AS "delete" FROM verdicts WHERE facility = 'office_visit'
