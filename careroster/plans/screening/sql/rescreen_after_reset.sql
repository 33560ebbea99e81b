-- uses: verdicts, diagnosis_codes, program_lists
WITH qualified_early AS (
    SELECT mrn
    FROM diagnosis_codes JOIN program_lists USING (facility, code)
    WHERE facility = 'office_visit' AND loaded_at < DATE '2023-07-01'
    GROUP BY mrn, program, needed
    HAVING count(DISTINCT code) >= needed
), first_run AS (
    SELECT row_id,
        blank_mrn OR bad_primary OR bad_secondary OR wrong_site
        OR row_id > min(row_id) OVER (PARTITION BY mrn)
        OR NOT EXISTS (FROM qualified_early q WHERE q.mrn = v.mrn)
        OR EXISTS (FROM exclusions x
                   WHERE x.facility = v.facility AND x.mrn = v.mrn AND x.loaded_at < DATE '2023-07-01')
        AS first_delete
    FROM verdicts v
    WHERE facility = 'office_visit' AND loaded_at < DATE '2023-07-01'
)
SELECT row_id, mrn, first_delete, "delete",
    CASE WHEN first_delete IS NULL THEN 'new'
         WHEN first_delete AND NOT "delete" THEN 'gained'
         WHEN "delete" AND NOT first_delete THEN 'lost'
         ELSE 'same' END AS change
FROM verdicts LEFT JOIN first_run USING (row_id)
WHERE facility = 'office_visit'
