-- uses: explode_codes
SELECT mrn, string_agg(code || ' x' || mentions, ', ' ORDER BY code) AS codes
FROM (SELECT mrn, code, count(*) AS mentions FROM explode_codes GROUP BY ALL)
GROUP BY mrn
