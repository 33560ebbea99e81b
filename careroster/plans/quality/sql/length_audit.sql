-- uses: row_providers, row_code_lists
SELECT facility, row_id, column_name, length(value) AS value_length,
    CASE WHEN column_name <> 'combined_diagnoses' OR facility = 'wide_codes' THEN 255
         WHEN facility = 'single_provider' THEN 2000 ELSE 10000 END AS width
FROM (FROM row_providers LEFT JOIN row_code_lists USING (facility, row_id))
UNPIVOT (value FOR column_name IN (combined_diagnoses, ccm_filtered_diagnoses, rpm_filtered_diagnoses,
                                   provider_full_name, provider_email, provider_signature))
WHERE value_length > width
