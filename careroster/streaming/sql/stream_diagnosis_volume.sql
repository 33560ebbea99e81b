SELECT facility, noted_at::DATE AS noted_on, sum(copies)::BIGINT AS row_count, count(*) AS entries,
    row_count - entries AS repeats,
    count(*) FILTER (first_loaded_at > noted_at + INTERVAL 168 HOURS) AS late_entries
FROM (
    SELECT facility, mrn, code, noted_at, count(*) AS copies, min(loaded_at) AS first_loaded_at
    FROM patient_diagnoses WHERE noted_at IS NOT NULL GROUP BY ALL)
GROUP BY facility, noted_on
