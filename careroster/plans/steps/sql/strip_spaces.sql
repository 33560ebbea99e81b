-- uses: collapse_delimiters
SELECT row_id, mrn, replace(cell, ' ', '') AS cell FROM collapse_delimiters
