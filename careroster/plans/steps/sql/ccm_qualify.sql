-- uses: verdicts
SELECT row_id, mrn, ccm_qualified FROM verdicts WHERE facility = 'office_visit'
