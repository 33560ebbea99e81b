-- Each patient's earliest roster row.
-- uses: patient_rows
SELECT * FROM patient_rows QUALIFY row_id = min(row_id) OVER (PARTITION BY facility, mrn)
