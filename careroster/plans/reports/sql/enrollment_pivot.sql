-- uses: verdicts
SELECT coalesce(facility, 'all') AS facility, coalesce(home_state, 'all') AS state, count(*) AS patients,
    count(*) FILTER (programs = 'CCM') AS ccm_only,
    count(*) FILTER (programs = 'RPM') AS rpm_only,
    count(*) FILTER (programs = 'CCMRPM') AS both_programs,
    count(*) FILTER (programs = '') AS insurance_only
FROM (
    SELECT facility, coalesce(nullif(upper(trim(state, ' ')), ''), 'unknown') AS home_state,
        concat(ccm_qualified, rpm_qualified) AS programs
    FROM verdicts WHERE NOT "delete") e
GROUP BY CUBE (e.facility, home_state)
