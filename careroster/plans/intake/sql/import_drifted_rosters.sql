-- uses: parsed_files, even_records, standard_columns
WITH places AS (
    SELECT file_id, list(name ORDER BY name) AS standard,
        list(coalesce(list_position(header, name),
                      if(list_contains(names, name), list_position(header, expected[list_position(names, name)]), NULL))
             ORDER BY name) AS taken
    FROM parsed_files, standard_columns
    WHERE kind = 'roster'
    GROUP BY file_id
), picked AS (
    SELECT file_id, record_no, facility, map(standard, [fields[place] FOR place IN taken]) AS field,
        [concat(header[place], '=', fields[place]) FOR place IN range(1, len(header) + 1)
         IF NOT list_contains(taken, place)] AS others
    FROM even_records JOIN places USING (file_id)
)
SELECT file_id, record_no, facility,
    field.mrn, field.first_name, field.last_name, field.birth_date, field.primary_insurance,
    field.secondary_insurance, field.home_phone, field.cell_phone, field.email, field.address_line1,
    field.address_line2, field.city, field.state, field.zip, field.patient_name, field.full_address,
    field.provider_name, field.provider_first_name, field.provider_last_name,
    if(len(others) > 0, array_to_string(others, '|'), NULL) AS other_fields
FROM picked
