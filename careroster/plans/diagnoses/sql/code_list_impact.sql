-- uses: program_lists, listed_codes
SELECT facility, program, code, count(mrn) AS patients,
    count(*) FILTER (held >= needed) AS qualified,
    count(*) FILTER (held >= needed AND held - 1 < needed) AS would_lose
FROM program_lists
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY facility, mrn, program) AS held FROM listed_codes)
    USING (facility, program, needed, code)
WHERE facility IN (SELECT facility FROM patient_diagnoses)
GROUP BY ALL
