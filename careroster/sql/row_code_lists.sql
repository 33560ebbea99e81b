-- The three code lists of each roster row that has codes.
-- uses: row_codes
SELECT facility, row_id,
    string_agg(code, ', ' ORDER BY code) AS combined_diagnoses,
    string_agg(code, ', ' ORDER BY code) FILTER (is_ccm) AS ccm_filtered_diagnoses,
    string_agg(code, ', ' ORDER BY code) FILTER (is_rpm) AS rpm_filtered_diagnoses,
    count(*) FILTER (is_ccm) AS ccm_count,
    count(*) FILTER (is_rpm) AS rpm_count,
    CASE WHEN ccm_count >= 2 THEN 'CCM' END AS ccm_qualified,
    CASE WHEN rpm_count >= 1 THEN 'RPM' END AS rpm_qualified,
    CASE WHEN rpm_count >= 1 THEN 'Monitoring Physiological Data' END AS rpm_monitoring_reason
FROM row_codes
GROUP BY facility, row_id
