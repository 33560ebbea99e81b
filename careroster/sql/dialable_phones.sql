-- Each phone spelling on the rosters that holds a usable number, with its ten digits.
-- uses: rosters
SELECT written, if(length(digits) = 11 AND digits[1] = '1', digits[2:], digits) AS phone
FROM (
    SELECT DISTINCT written, regexp_replace(written, '[^0-9]', '', 'g') AS digits
    FROM (SELECT unnest([home_phone, cell_phone]) AS written FROM rosters))
WHERE length(phone) = 10 AND phone <> repeat(phone[1], 10)
