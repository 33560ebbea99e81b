-- uses: listed_codes
WITH RECURSIVE held AS (
    SELECT facility, mrn, code, count(DISTINCT (facility, mrn)) OVER () AS everyone
    FROM listed_codes WHERE program = 'CCM'
), sets AS (
    SELECT facility, mrn, everyone, [code] AS codes FROM held
    UNION ALL
    SELECT s.facility, s.mrn, s.everyone, list_append(s.codes, h.code)
    FROM sets s JOIN held h ON h.facility = s.facility AND h.mrn = s.mrn AND h.code > s.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.codes, h.code) >= greatest(5, s.everyone / 1000)
)
SELECT array_to_string(codes, ', ') AS codes, len(codes)::INTEGER AS set_size,
    count(*) AS patients, count(*) / everyone AS support
FROM sets
WHERE len(codes) >= 2
GROUP BY sets.codes, everyone
