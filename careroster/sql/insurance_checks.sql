-- Whether each roster row fails the insurance rules of each profile.
-- uses: rosters, facilities
SELECT r.facility, r.row_id, f.facility AS profile,
    primary_insurance IS NOT NULL AND NOT CASE f.facility
        WHEN 'payer_only' THEN primary_insurance = 'MEDICARE A AND B'
        WHEN 'office_visit' THEN starts_with(primary_insurance, 'Medicare')
        WHEN 'single_provider' THEN starts_with(primary_insurance, 'MCR MEDICARE')
        WHEN 'named_site' THEN primary_insurance IN ('MEDICARE', 'Medicare Railroad')
        WHEN 'wide_codes' THEN starts_with(primary_insurance, 'MEDICARE')
    END AS bad_primary,
    f.facility <> 'named_site' AND coalesce(secondary_insurance, '') = '' AS missing_secondary,
    secondary_insurance IS NOT NULL AND CASE
        WHEN f.facility IN ('payer_only', 'wide_codes') THEN
            regexp_matches(secondary_insurance, 'TRICARE|ChampVA|MEDICAID|BLUE CROSS BLUE SHIELD SC')
        WHEN f.facility = 'office_visit' THEN
            regexp_matches(secondary_insurance, 'Tricare|^ChampVA|^Medicaid|^MEDICAID|BLUE CROSS BLUE SHIELD SC')
        ELSE false
    END AS denied_secondary
FROM rosters r, facilities f
