-- uses: screened, row_codes
SELECT facility, code, count(*) AS patients, count(*) FILTER (rpm_count = 1) AS sole_code
FROM screened JOIN row_codes USING (facility, row_id)
WHERE NOT "delete" AND rpm_device IS NULL AND is_rpm
GROUP BY ALL
