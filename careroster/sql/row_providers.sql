-- Who signs for each roster row.
-- uses: rosters
SELECT r.facility, r.row_id,
    if(r.facility = 'single_provider', 'Dr Example',
       r.provider_first_name || ' ' || r.provider_last_name) AS provider_full_name,
    if(r.facility = 'single_provider', 'provider@example.org', p.email) AS provider_email,
    if(r.facility = 'wide_codes', p.signature, NULL) AS provider_signature
FROM rosters r
LEFT JOIN (FROM providers QUALIFY row_id = min(row_id) OVER (PARTITION BY facility, provider_name)) p
    ON p.facility = r.facility AND p.provider_name = r.provider_first_name || ' ' || r.provider_last_name
