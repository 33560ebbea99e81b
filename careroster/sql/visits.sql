-- The patients' roster rows with a real appointment date, written exactly as yyyy-MM-dd.
-- uses: patient_rows
SELECT facility, row_id, mrn, try_strptime(appointment_date, '%Y-%m-%d')::DATE AS visit_date
FROM patient_rows
WHERE strftime(visit_date, '%Y-%m-%d') = appointment_date AND year(visit_date) > 0
