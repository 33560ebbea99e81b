-- The distinct codes that count for each roster row, and the lists they are on.
-- uses: rosters, diagnosis_codes, wide_code_pieces
SELECT *,
    EXISTS (FROM ccm_codes l WHERE l.diagnoses = c.code) AS is_ccm,
    EXISTS (FROM rpm_codes l WHERE l.diagnoses = c.code AND l.facility = c.facility) AS is_rpm
FROM (
    SELECT facility, row_id, code
    FROM rosters JOIN (SELECT DISTINCT facility, mrn, code FROM diagnosis_codes) USING (facility, mrn)
    WHERE facility IN ('office_visit', 'single_provider', 'named_site')
    UNION
    SELECT 'wide_codes', row_id, code FROM wide_code_pieces) c
