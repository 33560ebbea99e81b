-- uses: patient_codes, import_lookup_files
WITH codes AS (
    SELECT facility, mrn, code, bool_or(known) AS known,
        EXISTS (FROM ccm_codes l WHERE l.diagnoses = c.code) AS is_ccm,
        EXISTS (FROM rpm_codes l WHERE l.diagnoses = c.code AND l.facility = c.facility) AS is_rpm
    FROM (
        SELECT facility, mrn, code, true AS known FROM patient_codes
        UNION ALL
        SELECT facility, mrn, unnest(string_split(replace(code, ' ', ''), ',')), false
        FROM import_lookup_files WHERE trim(mrn, ' ') <> '') c
    WHERE code <> ''
    GROUP BY facility, mrn, code
)
SELECT facility, mrn, string_agg(code, ', ' ORDER BY code) FILTER (NOT known) AS added_codes,
    count(*) AS code_count,
    count(*) FILTER (is_ccm AND known) < 2 AND count(*) FILTER (is_ccm) >= 2 AS newly_ccm,
    count(*) FILTER (is_rpm AND known) = 0 AND count(*) FILTER (is_rpm) > 0 AS newly_rpm
FROM codes
GROUP BY facility, mrn
HAVING added_codes IS NOT NULL
