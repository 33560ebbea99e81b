-- uses: facilities, first_rows, dialable_phones
WITH judged AS (
    SELECT facility, mrn, coalesce(email, '') = '' AS no_email,
        EXISTS (FROM dialable_phones WHERE written = coalesce(nullif(cell_phone, ''), home_phone)) AS by_phone,
        EXISTS (FROM dialable_phones WHERE written = home_phone) AS by_home_phone,
        coalesce(regexp_full_match(email, '[^@ ]+@[^@ ]+') AND lower(email) <> 'none@example.com', false) AS by_email
    FROM first_rows
)
SELECT facility, count(mrn) AS patients, count(*) FILTER (by_phone) AS usable_phone,
    count(*) FILTER (by_home_phone AND NOT by_phone) AS good_phone_lost,
    count(*) FILTER (by_email) AS usable_email, count(*) FILTER (no_email) AS placeholder_email,
    count(*) FILTER (NOT by_phone AND NOT by_email) AS unreachable
FROM facilities LEFT JOIN judged USING (facility)
GROUP BY facility
