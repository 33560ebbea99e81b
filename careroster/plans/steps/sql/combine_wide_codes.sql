SELECT row_id, patient_chart_nbr AS mrn,
    array_to_string([coalesce(part, '') FOR part IN [pat_def_diag_1_code, pat_def_diag_2_code,
        pat_def_diag_3_code, pat_def_diag_4_code, pat_last_vst_diagnosis_codes]], ',') AS cell
FROM roster_wide_codes
