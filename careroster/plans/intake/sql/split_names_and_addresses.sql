WITH pieces AS (
    SELECT row_id, patient_account_number AS mrn, string_split(patient_name, ',') AS name,
        regexp_extract(coalesce(patient_full_address, ''),
            '(?s)\A(.+)(?:, |\n)([^,\n]+), ([A-Z]{2}) ([0-9]{5}(?:-[0-9]{4})?)\z',
            ['line1', 'city', 'state', 'zip']) AS address
    FROM roster_single_provider
)
SELECT row_id, mrn,
    if(len(name) > 1, nullif(trim(name[-1], ' '), ''), NULL) AS first_name,
    nullif(trim(if(len(name) > 1, array_to_string(name[:-2], ','), name[1]), ' '), '') AS last_name,
    address.zip <> '' AS address_parsed,
    nullif(address.line1, '') AS address_line1, nullif(address.city, '') AS city,
    nullif(address.state, '') AS state, nullif(address.zip, '') AS zip
FROM pieces
