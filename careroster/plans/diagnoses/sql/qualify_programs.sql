-- uses: listed_codes
SELECT facility, mrn,
    string_agg(code, ', ' ORDER BY code) FILTER (program = 'CCM') AS ccm_filtered_diagnoses,
    if(count(*) FILTER (program = 'CCM') >= 2, 'CCM', NULL) AS ccm_qualified,
    string_agg(code, ', ' ORDER BY code) FILTER (program = 'RPM') AS rpm_filtered_diagnoses,
    if(count(*) FILTER (program = 'RPM') >= 1, 'RPM', NULL) AS rpm_qualified,
    if(rpm_qualified = 'RPM', 'Monitoring Physiological Data', NULL) AS rpm_monitoring_reason
FROM (SELECT DISTINCT facility, mrn FROM patient_diagnoses WHERE trim(mrn, ' ') <> '')
LEFT JOIN listed_codes USING (facility, mrn)
GROUP BY facility, mrn
