-- uses: screen_wide_codes
SELECT unnest(['parquet', 'csv']) AS file_format, * FROM screen_wide_codes
