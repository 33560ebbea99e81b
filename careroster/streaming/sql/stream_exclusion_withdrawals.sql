-- uses: patient_rows
SELECT facility, mrn, min(row_id) AS first_row_id, min(loaded_at)::DATE AS rostered_on,
    excluded_at::DATE AS excluded_on, if(excluded_at <= min(loaded_at), 'blocked', 'withdrawn') AS action
FROM patient_rows
JOIN (SELECT facility, mrn, min(loaded_at) AS excluded_at FROM exclusions GROUP BY ALL) USING (facility, mrn)
GROUP BY facility, mrn, excluded_at
