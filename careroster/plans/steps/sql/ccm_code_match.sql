-- uses: verdicts
SELECT row_id, mrn, ccm_filtered_diagnoses FROM verdicts WHERE facility = 'office_visit'
