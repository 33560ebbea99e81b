-- uses: wide_code_pieces
SELECT row_id, mrn, code, min(slot) AS first_slot, count(*) AS mentions, bool_or(slot = 5) AS in_last_visit
FROM wide_code_pieces
GROUP BY ALL
