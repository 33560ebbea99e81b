-- uses: diagnosis_codes
SELECT mrn, code FROM diagnosis_codes WHERE facility = 'office_visit'
