-- uses: screened
SELECT row_id, mrn, provider_first_name, provider_last_name, provider_full_name
FROM screened
WHERE facility = 'payer_only'
