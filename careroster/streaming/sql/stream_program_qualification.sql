-- uses: listed_codes, assign_devices
SELECT facility, mrn, count(*) FILTER (program = 'CCM') AS ccm_count, count(*) FILTER (program = 'RPM') AS rpm_count,
    if(ccm_count >= 2, 'CCM', NULL) AS ccm_qualified, if(rpm_count >= 1, 'RPM', NULL) AS rpm_qualified, rpm_device
FROM listed_codes LEFT JOIN assign_devices USING (facility, mrn)
GROUP BY facility, mrn, rpm_device
HAVING ccm_count >= 2 OR rpm_count >= 1
