-- uses: verdicts
SELECT facility, primary_insurance, count(*) AS row_count,
    count(DISTINCT mrn) FILTER (NOT blank_mrn) AS patients, NOT bad_primary AS accepted,
    if(bad_primary, spelling LIKE '%medicare%' AND spelling NOT LIKE '%adv%', spelling LIKE '%adv%') AS needs_review
FROM (
    SELECT *, translate(primary_insurance, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM verdicts WHERE primary_insurance IS NOT NULL)
GROUP BY ALL
