-- uses: visits, patient_codes, program_lists
SELECT v.facility, row_id, v.mrn, visit_date,
    count(DISTINCT code) FILTER (program = 'CCM') AS ccm_count,
    count(DISTINCT code) FILTER (program = 'RPM') AS rpm_count,
    ccm_count >= 2 OR rpm_count >= 1 AS qualified
FROM visits v
LEFT JOIN (
    SELECT DISTINCT facility, mrn, program, code, noted_at::DATE AS noted_on
    FROM patient_codes JOIN program_lists USING (facility, code)
) c ON c.facility = v.facility AND c.mrn = v.mrn AND noted_on BETWEEN visit_date - 179 AND visit_date
GROUP BY v.facility, row_id, v.mrn, visit_date
