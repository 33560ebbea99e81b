-- uses: patient_rows
WITH patients AS (
    SELECT facility, mrn, list(DISTINCT date_trunc('month', loaded_at)::DATE) AS months FROM patient_rows GROUP BY ALL
), seen AS (
    SELECT facility, load_month, list_contains(months, load_month) AS now,
        list_contains(months, (load_month - INTERVAL 1 MONTH)::DATE) AS just_before,
        list_min(months) < load_month AS earlier
    FROM (SELECT DISTINCT facility, unnest(months) AS load_month FROM patients) JOIN patients USING (facility)
)
SELECT facility, load_month, count(*) FILTER (now) AS patients,
    count(*) FILTER (now AND NOT earlier) AS first_seen,
    count(*) FILTER (now AND just_before) AS continuing,
    count(*) FILTER (now AND earlier AND NOT just_before) AS returned,
    count(*) FILTER (just_before AND NOT now) AS dropped,
    count(*) FILTER (now OR earlier) AS known_patients
FROM seen
GROUP BY ALL
