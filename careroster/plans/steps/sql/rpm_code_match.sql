-- uses: verdicts
SELECT row_id, mrn, rpm_filtered_diagnoses FROM verdicts WHERE facility = 'office_visit'
