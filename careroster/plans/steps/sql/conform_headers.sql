-- uses: rosters
SELECT row_id, mrn, first_name, last_name, birth_date, primary_insurance, secondary_insurance,
    home_phone, cell_phone, email, address_line1, address_line2, city, state, zip,
    provider_first_name, provider_last_name
FROM rosters
WHERE facility = 'payer_only'
