-- uses: patient_rows
WITH fields AS (
    SELECT facility, mrn, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
        arg_max(first_name, row_id) FILTER (trim(first_name, ' ') <> '') AS first_name,
        arg_max(last_name, row_id) FILTER (trim(last_name, ' ') <> '') AS last_name,
        arg_max(patient_name, row_id) FILTER (trim(patient_name, ' ') <> '') AS patient_name,
        arg_max(birth_date, row_id) FILTER (trim(birth_date, ' ') <> '') AS birth_date,
        arg_max(primary_insurance, row_id) FILTER (trim(primary_insurance, ' ') <> '') AS primary_insurance,
        arg_max(secondary_insurance, row_id) FILTER (trim(secondary_insurance, ' ') <> '') AS secondary_insurance,
        arg_max(home_phone, row_id) FILTER (trim(home_phone, ' ') <> '') AS home_phone,
        arg_max(cell_phone, row_id) FILTER (trim(cell_phone, ' ') <> '') AS cell_phone,
        arg_max(email, row_id) FILTER (trim(email, ' ') <> '') AS email
    FROM patient_rows
    GROUP BY facility, mrn
), addresses AS (
    SELECT facility, mrn, address_line1, address_line2, city, state, zip, full_address
    FROM patient_rows
    WHERE trim(address_line1, ' ') <> '' OR trim(full_address, ' ') <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY facility, mrn)
)
SELECT * FROM fields LEFT JOIN addresses USING (facility, mrn)
