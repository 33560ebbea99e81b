-- uses: verdicts
SELECT facility, row_id, mrn, excluded, duplicate, blank_mrn, bad_primary, bad_secondary, wrong_site,
    no_program, "delete"
FROM verdicts
