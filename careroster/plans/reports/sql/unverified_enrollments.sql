-- uses: verdicts
SELECT facility, mrn, row_id, primary_insurance IS NULL AS null_primary,
    facility = 'office_visit' AND appointment_facility_pos IS NULL
        OR facility = 'named_site' AND appointment_facility_name IS NULL AS null_site,
    facility <> 'named_site' AND regexp_full_match(secondary_insurance, ' +') AS space_secondary,
    facility IN ('payer_only', 'office_visit', 'wide_codes') AND regexp_matches(
        translate(secondary_insurance, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        'tricare|champva|medicaid|blue cross blue shield sc') AS denied_lookalike
FROM verdicts
WHERE NOT "delete" AND (null_primary OR null_site OR space_secondary OR denied_lookalike)
