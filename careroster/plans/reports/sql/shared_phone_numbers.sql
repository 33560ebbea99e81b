-- uses: patient_rows, dialable_phones
SELECT phone, count(DISTINCT (facility, mrn)) AS patients, count(DISTINCT facility) AS facilities,
    count(DISTINCT nullif(birth_date, '')) AS birth_dates
FROM (SELECT *, unnest([home_phone, cell_phone]) AS written FROM patient_rows) JOIN dialable_phones USING (written)
GROUP BY phone
HAVING patients >= 2
