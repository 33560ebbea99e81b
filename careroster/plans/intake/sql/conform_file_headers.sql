-- uses: parsed_files, standard_columns
WITH fields AS (
    SELECT file_id, facility, header AS whole, expected, names,
        generate_subscripts(header, 1)::INTEGER AS position, unnest(header) AS field
    FROM parsed_files
    WHERE kind = 'roster'
), judged AS (
    SELECT *, name IS NOT NULL AND NOT list_contains(whole, name) AND list_position(whole, field) = position AS renamed
    FROM fields LEFT JOIN standard_columns ON name = names[list_position(expected, field)]
)
SELECT file_id, facility, position, coalesce(field, '') AS header,
    if(renamed, name, header) AS column_name, renamed
FROM judged
