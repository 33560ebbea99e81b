SELECT row_id, patient_acct_no AS mrn, row_number() OVER (ORDER BY row_id) AS load_position
FROM roster_office_visit
