-- uses: listed_codes
WITH RECURSIVE patients AS (
    SELECT facility, mrn, bool_or(program = 'RPM') AS monitored, list(code) FILTER (program = 'CCM') AS codes
    FROM listed_codes GROUP BY ALL
), picks AS (
    SELECT facility, 0 AS pick, NULL::VARCHAR AS code, 0::BIGINT AS gained,
        count(*) FILTER (monitored) AS covered, []::VARCHAR[] AS taken
    FROM patients GROUP BY facility
    UNION ALL
    SELECT facility, pick + 1, held, count(*), covered + count(*), list_append(taken, held)
    FROM picks JOIN (SELECT *, unnest(codes) AS held FROM patients WHERE NOT monitored) USING (facility)
    WHERE pick < 10 AND NOT list_has_any(codes, taken)
    GROUP BY facility, pick, covered, taken, held
    QUALIFY row_number() OVER (PARTITION BY facility ORDER BY count(*) DESC, held) = 1
)
SELECT facility, pick, code, gained, covered FROM picks WHERE pick > 0
