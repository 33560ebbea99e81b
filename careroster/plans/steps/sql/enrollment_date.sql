-- uses: screened
SELECT row_id, mrn, enrollment_date FROM screened WHERE facility = 'office_visit'
