-- uses: screened
SELECT row_id, mrn, rpm_device FROM screened WHERE facility = 'office_visit'
