-- The records of readable files that have as many fields as their header.
-- uses: parsed_files
SELECT *, if(status = 'ok', map(names, fields), NULL) AS field
FROM (
    SELECT file_id, facility, kind, status, header, expected, names,
        generate_subscripts(records, 1) AS record_no, unnest(records) AS fields
    FROM parsed_files)
WHERE len(fields) = len(header)
