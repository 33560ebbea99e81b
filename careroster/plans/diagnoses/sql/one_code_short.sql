-- uses: patient_codes
WITH codes AS (
    SELECT facility, mrn, code, max(noted_at)::DATE AS noted_on,
        EXISTS (FROM ccm_codes WHERE diagnoses = code) AS chronic,
        length(code) >= 3 AND EXISTS (FROM ccm_codes WHERE left(diagnoses, 3) = left(code, 3)) AS related
    FROM patient_codes ANTI JOIN exclusions USING (facility, mrn)
    GROUP BY facility, mrn, code
)
SELECT facility, mrn, max(code) FILTER (chronic) AS ccm_code, max(noted_on) FILTER (chronic) AS last_noted,
    count(*) - 1 AS other_codes,
    string_agg(code, ', ' ORDER BY code) FILTER (related AND NOT chronic) AS related_codes
FROM codes
GROUP BY facility, mrn
HAVING count(*) FILTER (chronic) = 1
