-- All rosters under standard names, told apart by facility.
SELECT 'payer_only' AS facility, * RENAME (
    medical_record_number__c AS mrn, first_name__c AS first_name, last_name__c AS last_name,
    date_of_birth__c AS birth_date, insurance_type__c AS primary_insurance,
    secondary_insurance_type__c AS secondary_insurance, home_phone__c AS home_phone,
    mobile_phone__c AS cell_phone, email__c AS email, street_address__c AS address_line1,
    streetadress2 AS address_line2, city__c AS city, state__c AS state, postal_code__c AS zip,
    provider_first_name__c AS provider_first_name, provider_last_name__c AS provider_last_name)
FROM roster_payer_only
UNION ALL BY NAME
SELECT * RENAME (
    patient_acct_no AS mrn, patient_first_name AS first_name, patient_last_name AS last_name,
    patient_dob AS birth_date, primary_insurance_name AS primary_insurance,
    secondary_insurance_name AS secondary_insurance, patient_home_phone AS home_phone,
    patient_cell_phone AS cell_phone, patient_e_mail AS email,
    patient_address_line_1 AS address_line1, patient_address_line_2 AS address_line2,
    patient_city AS city, patient_state AS state, patient_zip_code AS zip,
    appointment_provider_name AS provider_name)
FROM (
    SELECT 'office_visit' AS facility, * FROM roster_office_visit
    UNION ALL BY NAME
    SELECT 'named_site' AS facility, * FROM roster_named_site)
UNION ALL BY NAME
SELECT 'single_provider' AS facility, * RENAME (
    patient_account_number AS mrn, patient_dob AS birth_date,
    primary_insurance_name AS primary_insurance, secondary_insurance_name AS secondary_insurance,
    patient_home_phone AS home_phone, patient_cell_phone AS cell_phone, patient_email AS email,
    patient_full_address AS full_address, appointment_provider_name AS provider_name)
FROM roster_single_provider
UNION ALL BY NAME
SELECT 'wide_codes' AS facility, * RENAME (
    patient_chart_nbr AS mrn, pat_first_name AS first_name, pat_last_name AS last_name,
    pat_birth_date AS birth_date, pat_cv1_plan_name AS primary_insurance,
    pat_cv2_plan_name AS secondary_insurance, pat_home_phone AS home_phone,
    pat_home_phone_num AS cell_phone, pat_email AS email, pat_home_addr_line1 AS address_line1,
    pat_home_addr_line2 AS address_line2, pat_home_addr_city AS city, pat_home_addr_st AS state,
    pat_home_addr_zip AS zip, pat_assigned_prov_first_name AS provider_first_name,
    pat_assigned_prov_last_name AS provider_last_name)
FROM roster_wide_codes
