-- The facilities, whether or not they have rows.
SELECT unnest(['payer_only', 'office_visit', 'single_provider', 'named_site', 'wide_codes']) AS facility
