-- uses: verdicts, facilities
WITH judged AS (
    SELECT facility, [excluded, duplicate, blank_mrn, bad_primary, bad_secondary, wrong_site, no_program] AS flags,
        coalesce(list_position(flags, true), 8) AS removed_at
    FROM verdicts
)
SELECT facility, step, rule_name,
    count(*) FILTER (removed_at >= step) AS rows_in,
    count(*) FILTER (removed_at = step) AS rows_removed,
    count(*) FILTER (removed_at > step) AS rows_out,
    count(*) FILTER (flags[step]) AS rows_flagged,
    count(*) FILTER (flags[step] AND list_sum(flags::INTEGER[]) = 1) AS sole_reason
FROM facilities LEFT JOIN judged USING (facility),
    (VALUES (1, 'excluded'), (2, 'duplicate'), (3, 'blank_mrn'), (4, 'bad_primary'), (5, 'bad_secondary'),
            (6, 'wrong_site'), (7, 'no_program')) rules (step, rule_name)
GROUP BY ALL
