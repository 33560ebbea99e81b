-- uses: screened
SELECT coalesce(s.provider_name, '') AS provider_name,
    (row_number() OVER (
        PARTITION BY coalesce(s.provider_name, '') ORDER BY ccm_count DESC, rpm_count DESC, row_id
    ))::INTEGER AS call_order,
    mrn, first_name, last_name, home_phone, ccm_count, rpm_count
FROM screened s
WHERE facility = 'office_visit' AND NOT "delete" AND len(regexp_extract_all(home_phone, '[0-9]')) >= 10
QUALIFY call_order <= 25
