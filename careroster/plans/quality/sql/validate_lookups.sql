WITH entries AS (
    SELECT table_name, facility, coalesce(entry, '') AS entry, count(*) AS row_count,
        count(DISTINCT details) AS variants
    FROM (
        SELECT 'ccm_codes' AS table_name, 'all' AS facility, diagnoses AS entry, NULL AS details FROM ccm_codes
        UNION ALL SELECT 'rpm_codes', facility, diagnoses, NULL FROM rpm_codes
        UNION ALL SELECT 'device_rules', facility, diagnoses, [devices, data_point] FROM device_rules
        UNION ALL SELECT 'providers', facility, provider_name, [email, signature] FROM providers)
    GROUP BY ALL
)
SELECT table_name, facility, entry, problem, row_count
FROM entries e, unnest(['blank', 'unmatchable', 'repeated', 'conflicting', 'not_rpm', 'no_rule']) p (problem)
WHERE (trim(entry, ' ') = '') = (problem = 'blank') AND CASE problem
    WHEN 'unmatchable' THEN table_name <> 'providers' AND (entry LIKE '% %' OR entry LIKE '%,%')
    WHEN 'repeated' THEN row_count > 1
    WHEN 'conflicting' THEN variants > 1
    WHEN 'not_rpm' THEN table_name = 'device_rules'
        AND NOT EXISTS (FROM rpm_codes r WHERE r.facility = e.facility AND r.diagnoses = e.entry)
    WHEN 'no_rule' THEN table_name = 'rpm_codes'
        AND NOT EXISTS (FROM device_rules d WHERE d.facility = e.facility AND d.diagnoses = e.entry)
    ELSE true END
