-- uses: verdicts
SELECT facility, mrn, f.row_id AS first_row_id,
    CASE WHEN f.bad_primary THEN 'bad_primary' WHEN f.bad_secondary THEN 'bad_secondary'
         WHEN f.wrong_site THEN 'wrong_site' WHEN f.no_program THEN 'no_program' END AS first_reason,
    min(l.row_id) AS passing_row_id, count(*) AS passing_rows
FROM verdicts f JOIN verdicts l USING (facility, mrn)
WHERE f."delete" AND NOT f.duplicate AND l.duplicate
    AND NOT (l.excluded OR l.blank_mrn OR l.bad_primary OR l.bad_secondary OR l.wrong_site OR l.no_program)
GROUP BY ALL
