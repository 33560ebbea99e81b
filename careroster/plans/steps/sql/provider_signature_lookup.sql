-- uses: screened
SELECT row_id, mrn, provider_full_name, provider_email, provider_signature
FROM screened
WHERE facility = 'wide_codes'
