-- uses: rosters
SELECT facility, mrn,
    CASE WHEN count(*) FILTER (source = 1) = 0 THEN 'not_on_roster'
         WHEN count(*) FILTER (source = 2) = 0
             AND facility IN ('office_visit', 'single_provider', 'named_site') THEN 'no_diagnoses' END AS problem,
    count(*) FILTER (source = 1) AS roster_rows,
    count(*) FILTER (source = 2) AS diagnosis_rows,
    count(*) FILTER (source = 3) AS exclusion_rows
FROM (
    SELECT facility, mrn, 1 AS source FROM rosters
    UNION ALL SELECT facility, mrn, 2 FROM patient_diagnoses
    UNION ALL SELECT facility, mrn, 3 FROM exclusions)
WHERE trim(mrn, ' ') <> ''
GROUP BY facility, mrn
HAVING problem IS NOT NULL
