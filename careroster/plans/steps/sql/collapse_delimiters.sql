-- uses: combine_wide_codes
SELECT row_id, mrn, regexp_replace(cell, ',{2,}', ',', 'g') AS cell FROM combine_wide_codes
