-- uses: screened
SELECT facility, coalesce(rpm_device, 'unassigned') AS device, count(*) AS patients,
    count(ccm_qualified) AS also_ccm,
    count(*) FILTER (coalesce(trim(if(facility = 'single_provider', full_address, address_line1), ' '), '') = '')
        AS no_address,
    count(*) / sum(count(*)) OVER (PARTITION BY facility) AS share
FROM screened
WHERE NOT "delete" AND rpm_qualified = 'RPM'
GROUP BY facility, device
