WITH chronic AS (
    SELECT facility, mrn, noted_at,
        list_intersect(string_split(replace(code, ' ', ''), ','),
                       (SELECT list(diagnoses) FROM ccm_codes WHERE diagnoses <> '')) AS codes
    FROM patient_diagnoses
    WHERE trim(mrn, ' ') <> '' AND noted_at IS NOT NULL
), breaks AS (
    SELECT *, noted_at > lag(noted_at) OVER (PARTITION BY facility, mrn ORDER BY noted_at) + INTERVAL 720 HOURS AS breaks
    FROM chronic
    WHERE len(codes) > 0
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY facility, mrn ORDER BY noted_at) AS episode FROM breaks
)
SELECT facility, mrn, min(noted_at)::DATE AS started_on, max(noted_at)::DATE AS ended_on,
    count(*) AS row_count, len(list_distinct(flatten(list(codes)))) AS ccm_count
FROM numbered
GROUP BY facility, mrn, episode
