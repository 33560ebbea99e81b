-- uses: screened
SELECT row_id, mrn, provider_full_name, provider_email FROM screened WHERE facility = 'single_provider'
