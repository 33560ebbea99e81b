-- uses: patient_codes, program_lists
WITH entries AS (
    SELECT *, upper(regexp_replace(code, '[^A-Za-z0-9]', '', 'g')) AS loose FROM program_lists
), codes AS (
    SELECT DISTINCT facility, mrn, code, nullif(upper(regexp_replace(code, '[^A-Za-z0-9]', '', 'g')), '') AS loose
    FROM patient_codes
), hits AS (
    SELECT c.*, p.*,
        EXISTS (FROM entries e WHERE e.facility = c.facility AND e.program = p.program AND e.code = c.code) AS exact,
        EXISTS (FROM entries e WHERE e.facility = c.facility AND e.program = p.program AND e.loose = c.loose) AS near
    FROM codes c, (VALUES ('CCM', 2), ('RPM', 1)) p (program, needed)
)
SELECT facility, mrn, program, count(*) FILTER (exact) AS exact_matches,
    count(DISTINCT loose) FILTER (near) AS loose_matches,
    string_agg(code, ', ' ORDER BY code) FILTER (near AND NOT exact) AS suspect_codes
FROM hits
GROUP BY facility, mrn, program, needed
HAVING exact_matches < needed AND loose_matches >= needed
