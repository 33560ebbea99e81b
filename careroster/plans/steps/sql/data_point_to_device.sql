-- uses: screened
SELECT row_id, mrn, rpm_data_point, rpm_device FROM screened WHERE facility = 'wide_codes'
