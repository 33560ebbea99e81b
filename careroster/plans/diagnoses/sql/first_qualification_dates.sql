-- uses: patient_codes, program_lists
WITH firsts AS (
    SELECT facility, mrn, program, needed, code, min(noted_at) AS noted_at, min(loaded_at) AS loaded_at
    FROM patient_codes JOIN program_lists USING (facility, code)
    WHERE noted_at IS NOT NULL
    GROUP BY ALL
)
SELECT facility, mrn, program, list(code ORDER BY noted_at, code)[needed] AS deciding_code,
    list(noted_at ORDER BY noted_at)[needed]::DATE AS qualified_on,
    list(loaded_at ORDER BY loaded_at)[needed]::DATE AS known_on
FROM firsts
GROUP BY facility, mrn, program, needed
HAVING count(*) >= needed
