-- The distinct entries of each program's list at each facility, and how many the program needs.
-- uses: facilities
SELECT facility, 'CCM' AS program, 2 AS needed, diagnoses AS code
FROM (SELECT facility FROM facilities UNION SELECT facility FROM patient_diagnoses), ccm_codes
WHERE diagnoses IS NOT NULL
UNION
SELECT facility, 'RPM', 1, diagnoses FROM rpm_codes WHERE diagnoses IS NOT NULL
