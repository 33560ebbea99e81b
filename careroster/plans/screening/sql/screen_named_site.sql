-- uses: screened
SELECT row_id, mrn, first_name, last_name, birth_date, primary_insurance, secondary_insurance,
    home_phone, cell_phone, email, address_line1, address_line2, city, state, zip,
    provider_name, appointment_date, appointment_facility_name,
    "delete", provider_full_name, provider_email, provider_signature, enrollment_date,
    combined_diagnoses, ccm_filtered_diagnoses, ccm_qualified, rpm_filtered_diagnoses, rpm_qualified,
    rpm_monitoring_reason, rpm_device, rpm_data_point
FROM screened
WHERE facility = 'named_site' AND NOT "delete"
