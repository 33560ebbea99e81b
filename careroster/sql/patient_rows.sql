-- The roster rows that name a patient.
-- uses: rosters
SELECT * FROM rosters WHERE trim(mrn, ' ') <> ''
