-- uses: screened
SELECT row_id, mrn, rpm_data_point FROM screened WHERE facility = 'wide_codes'
