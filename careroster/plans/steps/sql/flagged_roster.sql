-- uses: screen_wide_codes
SELECT * FROM screen_wide_codes
