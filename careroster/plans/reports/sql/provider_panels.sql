-- uses: screened
SELECT facility,
    coalesce(if(facility IN ('office_visit', 'named_site'), provider_name, provider_full_name), '') AS provider,
    max(provider_email) AS provider_email, count(*) AS patients,
    count(ccm_qualified) AS ccm_patients, count(rpm_qualified) AS rpm_patients,
    rank() OVER (PARTITION BY facility ORDER BY count(*) DESC) AS panel_rank
FROM screened
WHERE NOT "delete"
GROUP BY facility, provider
