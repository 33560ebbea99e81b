-- The device and measurement of each roster row that a device rule matches.
-- uses: row_codes
SELECT c.facility, c.row_id,
    CASE WHEN c.facility <> 'wide_codes' THEN d.devices
         WHEN d.data_point = 'Blood Pressure' THEN 'Blood Pressure Monitor'
         WHEN d.data_point = 'Blood Glucose' THEN 'Glucose Meter'
         WHEN d.data_point IN ('Oxygen Saturation', 'Oxygen Satuation') THEN 'Pulse Oximeter'
    END AS rpm_device,
    CASE WHEN c.facility = 'wide_codes' THEN d.data_point
         WHEN d.devices = 'Blood Pressure Monitor' THEN 'Blood Pressure'
         WHEN d.devices = 'Glucose Meter' THEN 'Blood Glucose'
         WHEN d.devices = 'Pulse Oximeter' THEN 'Oxygen Saturation'
    END AS rpm_data_point
FROM row_codes c JOIN device_rules d ON d.facility = c.facility AND d.diagnoses = c.code
WHERE c.is_rpm
QUALIFY d.row_id = min(d.row_id) OVER (PARTITION BY c.facility, c.row_id)
