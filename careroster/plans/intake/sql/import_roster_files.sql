-- uses: even_records
SELECT file_id, record_no, facility,
    row_number() OVER (PARTITION BY facility ORDER BY file_id, record_no) AS load_position,
    field.mrn, field.first_name, field.last_name, field.birth_date, field.primary_insurance,
    field.secondary_insurance, field.home_phone, field.cell_phone, field.email, field.address_line1,
    field.address_line2, field.city, field.state, field.zip, field.patient_name, field.full_address,
    field.provider_name, field.provider_first_name, field.provider_last_name, field.appointment_date,
    field.appointment_facility_pos, field.financial_class, field.appointment_facility_name,
    field.pat_def_diag_1_code, field.pat_def_diag_2_code, field.pat_def_diag_3_code,
    field.pat_def_diag_4_code, field.pat_last_vst_diagnosis_codes
FROM even_records
WHERE status = 'ok' AND kind = 'roster'
