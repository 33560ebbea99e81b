-- uses: patient_codes
SELECT facility, mrn, diagnosis_rows, count(code) AS code_count,
    string_agg(code, ', ' ORDER BY code) AS combined_diagnoses
FROM (SELECT facility, mrn, count(*) AS diagnosis_rows FROM patient_diagnoses WHERE trim(mrn, ' ') <> '' GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT facility, mrn, code FROM patient_codes) USING (facility, mrn)
GROUP BY ALL
