-- uses: listed_codes
WITH held AS (
    SELECT facility, mrn, code, count(*) OVER (PARTITION BY code) AS holders
    FROM listed_codes WHERE program = 'CCM'
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients,
    a.holders AS patients_a, b.holders AS patients_b,
    count(*) * (SELECT count(DISTINCT (facility, mrn)) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.facility = b.facility AND a.mrn = b.mrn AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
