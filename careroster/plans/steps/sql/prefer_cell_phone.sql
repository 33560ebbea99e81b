-- uses: rosters
SELECT row_id, mrn, coalesce(nullif(cell_phone, ''), home_phone) AS home_phone, cell_phone
FROM rosters
WHERE facility = 'office_visit'
