-- uses: verdicts
SELECT row_id, mrn, combined_diagnoses FROM verdicts WHERE facility = 'single_provider'
