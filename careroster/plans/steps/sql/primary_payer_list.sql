-- uses: verdicts
SELECT row_id, mrn, primary_insurance, bad_primary AS "delete" FROM verdicts WHERE facility = 'named_site'
