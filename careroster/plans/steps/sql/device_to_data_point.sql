-- uses: screened
SELECT row_id, mrn, rpm_device, rpm_data_point FROM screened WHERE facility = 'office_visit'
