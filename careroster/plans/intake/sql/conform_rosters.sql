-- uses: rosters
SELECT facility, row_id, loaded_at::DATE AS load_date, mrn, first_name, last_name, birth_date,
    primary_insurance, secondary_insurance, home_phone, cell_phone, email, address_line1, address_line2,
    city, state, zip, patient_name, full_address, provider_name, provider_first_name, provider_last_name,
    appointment_date, appointment_facility_pos, financial_class, appointment_facility_name,
    pat_def_diag_1_code, pat_def_diag_2_code, pat_def_diag_3_code, pat_def_diag_4_code,
    pat_last_vst_diagnosis_codes, false AS "delete"
FROM rosters
