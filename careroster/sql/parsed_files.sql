-- Each delivered file with its status and, if it is valid CSV, its header and records.
-- uses: expected_headers
WITH texts AS (
    SELECT *, regexp_replace(coalesce(content, ''), '^\x{FEFF}', '') AS text,
        regexp_full_match(text, '("([^"]|"")*"|[^",\r\n]*)((,|\r?\n)("([^"]|"")*"|[^",\r\n]*))*') AS valid
    FROM csv_files
), split AS (
    SELECT *, CASE WHEN valid THEN [
            [if(field[2] = '"', replace(field[3:-2], '""', '"'), nullif(field[2:], ''))
             FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^",])*')]
            FOR line IN regexp_extract_all(text, '("[^"]*"|[^"\r\n])+')] END AS lines
    FROM texts
)
SELECT file_id, facility, f.kind, received_at, content, expected, names,
    lines[1] AS header, lines[2:] AS records,
    CASE WHEN NOT valid THEN 'bad_quoting'
         WHEN len(lines) = 0 THEN 'empty'
         WHEN lines[1] IS NOT DISTINCT FROM expected THEN 'ok'
         ELSE 'bad_header' END AS status,
    if(status = 'ok', len([r FOR r IN lines[2:] IF len(r) = len(lines[1])]), NULL) AS good_records,
    len(lines) - 1 - good_records AS bad_records
FROM split f
LEFT JOIN expected_headers e ON e.kind = f.kind AND e.owner = if(f.kind = 'roster', facility, '')
