-- uses: import_roster_files, import_lookup_files
WITH delivered AS (
    SELECT kind, mrn, code FROM import_lookup_files WHERE facility = 'office_visit'
), excluded AS (
    SELECT mrn FROM exclusions WHERE facility = 'office_visit'
    UNION SELECT mrn FROM delivered WHERE kind = 'exclusions'
), codes AS (
    SELECT DISTINCT mrn, code,
        EXISTS (FROM ccm_codes WHERE diagnoses = code) AS is_ccm,
        EXISTS (FROM rpm_codes WHERE diagnoses = code AND facility = 'office_visit') AS is_rpm
    FROM (
        SELECT mrn, unnest(string_split(replace(code, ' ', ''), ',')) AS code
        FROM (SELECT mrn, code FROM patient_diagnoses WHERE facility = 'office_visit'
              UNION SELECT mrn, code FROM delivered WHERE kind = 'diagnoses'))
    WHERE code <> ''
), programs AS (
    SELECT mrn, string_agg(code, ', ' ORDER BY code) AS combined_diagnoses,
        string_agg(code, ', ' ORDER BY code) FILTER (is_ccm) AS ccm_filtered_diagnoses,
        if(count(*) FILTER (is_ccm) >= 2, 'CCM', NULL) AS ccm_qualified,
        string_agg(code, ', ' ORDER BY code) FILTER (is_rpm) AS rpm_filtered_diagnoses,
        if(bool_or(is_rpm), 'RPM', NULL) AS rpm_qualified,
        if(bool_or(is_rpm), 'Monitoring Physiological Data', NULL) AS rpm_monitoring_reason
    FROM codes GROUP BY mrn
), assigned AS (
    SELECT mrn, devices AS rpm_device
    FROM codes JOIN device_rules ON diagnoses = code AND facility = 'office_visit'
    WHERE is_rpm
    QUALIFY row_id = min(row_id) OVER (PARTITION BY mrn)
), first_records AS (
    FROM import_roster_files
    WHERE facility = 'office_visit' AND trim(mrn, ' ') <> ''
    QUALIFY load_position = min(load_position) OVER (PARTITION BY mrn)
)
SELECT file_id, record_no, mrn,
    upper(first_name[1]) || lower(first_name[2:]) AS first_name,
    upper(last_name[1]) || lower(last_name[2:]) AS last_name,
    birth_date, primary_insurance, secondary_insurance,
    coalesce(nullif(cell_phone, ''), regexp_replace(home_phone, '[() -]', '', 'g')) AS home_phone,
    cell_phone, coalesce(nullif(email, ''), 'clinic+' || mrn || '@example.org') AS email,
    address_line1, address_line2, city, state, zip, provider_name, '2024-01-31' AS enrollment_date,
    programs.* EXCLUDE (mrn), rpm_device,
    CASE rpm_device WHEN 'Blood Pressure Monitor' THEN 'Blood Pressure' WHEN 'Glucose Meter' THEN 'Blood Glucose'
                    WHEN 'Pulse Oximeter' THEN 'Oxygen Saturation' END AS rpm_data_point
FROM first_records JOIN programs USING (mrn) LEFT JOIN assigned USING (mrn) ANTI JOIN excluded USING (mrn)
WHERE coalesce(ccm_qualified, rpm_qualified) IS NOT NULL
    AND coalesce(starts_with(primary_insurance, 'Medicare'), true)
    AND coalesce(appointment_facility_pos, '11') = '11'
    AND secondary_insurance <> ''
    AND NOT regexp_matches(secondary_insurance, 'Tricare|^ChampVA|^Medicaid|^MEDICAID|BLUE CROSS BLUE SHIELD SC')
