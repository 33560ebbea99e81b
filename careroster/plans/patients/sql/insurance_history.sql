-- uses: patient_rows
WITH islands AS (
    SELECT facility, mrn, primary_insurance, secondary_insurance, row_id, loaded_at,
        row_number() OVER (PARTITION BY facility, mrn ORDER BY row_id)
        - row_number() OVER (PARTITION BY facility, mrn, primary_insurance, secondary_insurance ORDER BY row_id)
        AS island
    FROM patient_rows
), runs AS (
    SELECT facility, mrn, primary_insurance, secondary_insurance, min(row_id) AS first_row_id,
        count(*) AS row_count, arg_min(loaded_at, row_id)::DATE AS valid_from
    FROM islands
    GROUP BY facility, mrn, primary_insurance, secondary_insurance, island
)
SELECT facility, mrn, row_number() OVER in_order AS version, * EXCLUDE (facility, mrn),
    lead(valid_from) OVER in_order AS valid_to
FROM runs
WINDOW in_order AS (PARTITION BY facility, mrn ORDER BY first_row_id)
