-- uses: patient_rows
SELECT facility, mrn, min(row_id) AS kept_row_id, count(*) AS row_count,
    count(DISTINCT surname) FILTER (trim(surname, ' ') <> '') AS surnames,
    count(DISTINCT birth_date) FILTER (trim(birth_date, ' ') <> '') AS birth_dates,
    count(DISTINCT primary_insurance) FILTER (trim(primary_insurance, ' ') <> '') AS primaries,
    count(DISTINCT secondary_insurance) FILTER (trim(secondary_insurance, ' ') <> '') AS secondaries,
    CASE WHEN surnames > 1 AND birth_dates > 1 THEN 'identity_conflict'
         WHEN primaries > 1 OR secondaries > 1 THEN 'insurance_conflict' ELSE 'harmless' END AS verdict
FROM (SELECT *, if(facility = 'single_provider', patient_name, last_name) AS surname FROM patient_rows)
GROUP BY facility, mrn
HAVING row_count > 1
