-- uses: validate_deliveries
SELECT file_id, facility, kind,
    CASE WHEN status <> 'ok' THEN 'rejected' WHEN resend_of IS NULL THEN 'loaded' ELSE 'skipped' END AS outcome,
    if(outcome = 'loaded', good_records, 0) AS stored_records
FROM validate_deliveries
