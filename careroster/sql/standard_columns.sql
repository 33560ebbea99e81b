-- The standard names of roster columns.
SELECT unnest(['mrn', 'first_name', 'last_name', 'birth_date', 'primary_insurance',
    'secondary_insurance', 'home_phone', 'cell_phone', 'email', 'address_line1', 'address_line2',
    'city', 'state', 'zip', 'patient_name', 'full_address', 'provider_name', 'provider_first_name',
    'provider_last_name']) AS name
