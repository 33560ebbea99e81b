-- Every roster row as screening leaves it.
-- uses: verdicts, row_devices, row_providers
SELECT * REPLACE (
        upper(first_name[1]) || lower(first_name[2:]) AS first_name,
        upper(last_name[1]) || lower(last_name[2:]) AS last_name,
        if(facility = 'named_site', replace(cell_phone, '-', ''), cell_phone) AS cell_phone,
        if(facility = 'named_site',
           coalesce(nullif(replace(cell_phone, '-', ''), ''), replace(home_phone, '-', '')),
           coalesce(nullif(cell_phone, ''), regexp_replace(home_phone, '[() -]', '', 'g'))) AS home_phone,
        coalesce(nullif(email, ''), concat('clinic+', mrn, '@example.org')) AS email),
    '2024-01-31' AS enrollment_date
FROM verdicts
JOIN row_providers USING (facility, row_id)
LEFT JOIN row_devices USING (facility, row_id)
