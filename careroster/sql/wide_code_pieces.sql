-- One row per code in the five code columns of a roster row, with the number of its column.
SELECT * FROM (
    SELECT row_id, mrn, slot, unnest(string_split(replace(cell, ' ', ''), ',')) AS code
    FROM (
        SELECT row_id, patient_chart_nbr AS mrn, unnest([1, 2, 3, 4, 5]) AS slot,
            unnest([pat_def_diag_1_code, pat_def_diag_2_code, pat_def_diag_3_code,
                    pat_def_diag_4_code, pat_last_vst_diagnosis_codes]) AS cell
        FROM roster_wide_codes))
WHERE code <> ''
