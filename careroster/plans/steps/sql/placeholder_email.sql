-- uses: screened
SELECT row_id, mrn, email FROM screened WHERE facility = 'office_visit'
