-- Each patient's distinct codes on each program's list.
-- uses: patient_codes, program_lists
SELECT DISTINCT facility, mrn, program, needed, code FROM patient_codes JOIN program_lists USING (facility, code)
