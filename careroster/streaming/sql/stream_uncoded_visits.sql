-- uses: visits, patient_codes
SELECT mrn, visit_date, min(row_id) AS first_row_id
FROM visits v
WHERE facility = 'office_visit' AND NOT EXISTS (
    FROM patient_codes c
    WHERE c.facility = v.facility AND c.mrn = v.mrn
        AND noted_at::DATE = visit_date AND loaded_at::DATE <= noted_at::DATE + 7)
GROUP BY ALL
