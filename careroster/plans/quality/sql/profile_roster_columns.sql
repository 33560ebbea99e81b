-- The outer joins give each roster at least one row, so that an empty one still shows its columns.
WITH cells AS (
    SELECT 'payer_only' AS facility, row_id, column_name, value
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN roster_payer_only r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
    UNION ALL
    SELECT 'office_visit', row_id, column_name, value
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN roster_office_visit r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
    UNION ALL
    SELECT 'single_provider', row_id, column_name, value
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN roster_single_provider r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
    UNION ALL
    SELECT 'named_site', row_id, column_name, value
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN roster_named_site r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
    UNION ALL
    SELECT 'wide_codes', row_id, column_name, value
    FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN roster_wide_codes r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
)
SELECT facility, column_name, count(row_id) AS row_count,
    count(row_id) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (regexp_full_match(value, ' +')) AS space_count,
    count(*) FILTER ((value LIKE ' %' OR value LIKE '% ') AND NOT regexp_full_match(value, ' +')) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value)) AS max_length
FROM cells
GROUP BY ALL
