-- Every roster row with its code lists and each reason to reject it.
-- uses: rosters, insurance_checks, row_code_lists
SELECT *,
    excluded OR duplicate OR blank_mrn OR bad_primary OR bad_secondary OR wrong_site OR no_program AS "delete"
FROM (
    SELECT r.*, c.* EXCLUDE (facility, row_id),
        EXISTS (FROM exclusions x WHERE x.facility = r.facility AND x.mrn = r.mrn) AS excluded,
        row_number() OVER (PARTITION BY r.facility, r.mrn ORDER BY r.row_id) > 1 AS duplicate,
        coalesce(trim(r.mrn, ' '), '') = '' AS blank_mrn,
        i.bad_primary,
        i.missing_secondary OR i.denied_secondary AS bad_secondary,
        coalesce(appointment_facility_pos <> '11', appointment_facility_name <> 'Main Clinic', false) AS wrong_site,
        r.facility <> 'payer_only' AND coalesce(ccm_qualified, rpm_qualified) IS NULL AS no_program
    FROM rosters r
    JOIN insurance_checks i ON i.facility = r.facility AND i.row_id = r.row_id AND i.profile = r.facility
    LEFT JOIN row_code_lists c ON c.facility = r.facility AND c.row_id = r.row_id)
