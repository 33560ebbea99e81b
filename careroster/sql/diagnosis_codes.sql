-- One row per code in a diagnosis entry, whatever its record number.
SELECT * FROM (
    SELECT facility, mrn, noted_at, loaded_at, unnest(string_split(replace(code, ' ', ''), ',')) AS code
    FROM patient_diagnoses)
WHERE code <> ''
