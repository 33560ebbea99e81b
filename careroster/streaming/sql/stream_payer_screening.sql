-- uses: screen_payer_only
SELECT mrn, row_id, primary_insurance, secondary_insurance, home_phone, email FROM screen_payer_only
