-- uses: patient_rows, insurance_checks
WITH exports AS (
    SELECT mrn, row_id, primary_insurance, secondary_insurance, last_day(loaded_at) AS month_end,
        NOT (bad_primary OR missing_secondary OR denied_secondary OR EXISTS (
            FROM exclusions x
            WHERE x.facility = r.facility AND x.mrn = r.mrn
                AND last_day(x.loaded_at) <= last_day(r.loaded_at))) AS passes
    FROM patient_rows r JOIN insurance_checks USING (facility, row_id)
    WHERE facility = 'payer_only' AND profile = 'payer_only'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY mrn, last_day(loaded_at))
), entered AS (
    SELECT mrn, min(month_end) AS enrollment_date FROM exports WHERE passes GROUP BY mrn
)
SELECT mrn, row_id, primary_insurance, secondary_insurance, enrollment_date,
    if(passes, 'active', 'lapsed') AS status,
    count(*) OVER (PARTITION BY mrn) - 1 AS updates
FROM exports JOIN entered USING (mrn)
WHERE month_end >= enrollment_date
QUALIFY month_end = max(month_end) OVER (PARTITION BY mrn)
