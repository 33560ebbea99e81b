-- uses: rosters
SELECT row_id, mrn, regexp_replace(home_phone, '[() -]', '', 'g') AS home_phone, cell_phone
FROM rosters
WHERE facility = 'office_visit'
