-- uses: screened
SELECT row_id, mrn, first_name, last_name FROM screened WHERE facility = 'office_visit'
