-- uses: facilities, first_rows, insurance_checks
SELECT facility, profile, count(row_id) AS patients,
    count(*) FILTER (NOT bad_primary) AS primary_pass,
    count(*) FILTER (NOT (missing_secondary OR denied_secondary)) AS secondary_pass,
    count(*) FILTER (NOT (bad_primary OR missing_secondary OR denied_secondary)) AS both_pass
FROM (FROM facilities, (SELECT facility AS profile FROM facilities))
LEFT JOIN (FROM insurance_checks SEMI JOIN first_rows USING (facility, row_id)) USING (facility, profile)
GROUP BY ALL
