-- uses: rosters
WITH numbers AS (
    SELECT *, nullif(translate(ltrim(replace(mrn, ' ', ''), '0'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS loose
    FROM (
        SELECT facility, mrn, min(row_id) AS first_row_id, count(*) AS roster_rows
        FROM rosters ANTI JOIN exclusions USING (facility, mrn) GROUP BY ALL
        UNION SELECT facility, mrn, NULL, 0 FROM exclusions)
)
SELECT facility, r.mrn, r.first_row_id, r.roster_rows, count(*) AS spellings, min(x.mrn) AS excluded_as
FROM numbers r JOIN numbers x USING (facility, loose)
WHERE r.roster_rows > 0 AND x.roster_rows = 0
GROUP BY ALL
