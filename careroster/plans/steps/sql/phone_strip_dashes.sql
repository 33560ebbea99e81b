-- uses: rosters
SELECT row_id, mrn, replace(home_phone, '-', '') AS home_phone, replace(cell_phone, '-', '') AS cell_phone
FROM rosters
WHERE facility = 'named_site'
