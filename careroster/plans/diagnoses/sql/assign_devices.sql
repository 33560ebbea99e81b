-- uses: listed_codes
WITH offers AS (
    SELECT c.facility, mrn, devices,
        first(row_id) OVER earliest AS rule_row_id,
        first(diagnoses) OVER earliest AS rule_code,
        first(devices) OVER earliest AS rpm_device
    FROM listed_codes c LEFT JOIN device_rules d ON d.facility = c.facility AND d.diagnoses = c.code
    WHERE program = 'RPM'
    WINDOW earliest AS (PARTITION BY c.facility, mrn ORDER BY row_id NULLS LAST)
)
SELECT facility, mrn, rule_row_id, rule_code, rpm_device,
    CASE rpm_device WHEN 'Blood Pressure Monitor' THEN 'Blood Pressure' WHEN 'Glucose Meter' THEN 'Blood Glucose'
                    WHEN 'Pulse Oximeter' THEN 'Oxygen Saturation' END AS rpm_data_point,
    count(DISTINCT devices) AS device_options,
    string_agg(DISTINCT devices, ', ' ORDER BY devices) FILTER (devices IS DISTINCT FROM rpm_device) AS other_devices
FROM offers
GROUP BY ALL
