-- uses: even_records
SELECT file_id, record_no, facility, kind, field.mrn, field.code
FROM even_records
WHERE status = 'ok' AND kind IN ('diagnoses', 'exclusions')
