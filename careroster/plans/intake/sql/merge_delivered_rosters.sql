-- uses: patient_rows, import_roster_files
WITH stored AS (
    SELECT facility, mrn, struct_pack(primary_insurance, secondary_insurance, home_phone, cell_phone, email) AS old
    FROM patient_rows
    QUALIFY row_id = max(row_id) OVER (PARTITION BY facility, mrn)
), delivered AS (
    SELECT facility, mrn, file_id,
        struct_pack(primary_insurance, secondary_insurance, home_phone, cell_phone, email) AS new
    FROM import_roster_files
    WHERE trim(mrn, ' ') <> ''
    QUALIFY load_position = max(load_position) OVER (PARTITION BY facility, mrn)
)
SELECT facility, mrn, unnest(coalesce(new, old)),
    CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
         WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS action,
    file_id
FROM stored FULL JOIN delivered USING (facility, mrn)
