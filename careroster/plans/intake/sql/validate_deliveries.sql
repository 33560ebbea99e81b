-- uses: parsed_files
SELECT file_id, facility, kind, status, good_records, bad_records,
    (SELECT min(e.file_id) FROM csv_files e
     WHERE e.file_id < f.file_id AND e.facility = f.facility AND e.kind = f.kind AND e.content = f.content
    ) AS resend_of
FROM parsed_files f
