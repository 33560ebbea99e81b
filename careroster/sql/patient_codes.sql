-- One row per code in a patient's diagnosis entries, repeats included.
-- uses: diagnosis_codes
SELECT * FROM diagnosis_codes WHERE trim(mrn, ' ') <> ''
