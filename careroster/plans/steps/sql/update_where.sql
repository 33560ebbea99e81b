-- uses: rosters
SELECT row_id, mrn, if(cell_phone <> '', cell_phone, r.home_phone) AS home_phone, cell_phone,
    if(cell_phone <> '', r.home_phone, NULL) AS replaced_phone
FROM rosters r
WHERE facility = 'office_visit'
