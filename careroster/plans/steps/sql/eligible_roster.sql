-- uses: screen_office_visit
SELECT * FROM screen_office_visit
