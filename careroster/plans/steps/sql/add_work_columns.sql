-- uses: conform_headers
SELECT *, false AS "delete", NULL::VARCHAR AS provider_full_name, NULL::VARCHAR AS provider_email,
    NULL::VARCHAR AS provider_signature, NULL::VARCHAR AS enrollment_date,
    NULL::VARCHAR AS combined_diagnoses, NULL::VARCHAR AS ccm_filtered_diagnoses,
    NULL::VARCHAR AS ccm_qualified, NULL::VARCHAR AS rpm_filtered_diagnoses,
    NULL::VARCHAR AS rpm_qualified, NULL::VARCHAR AS rpm_monitoring_reason,
    NULL::VARCHAR AS rpm_device, NULL::VARCHAR AS rpm_data_point
FROM conform_headers
