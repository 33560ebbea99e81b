-- The header expected of each kind of file, and the column that each of its fields fills.
SELECT kind, owner, string_split(header, ',') AS expected, string_split(names, ',') AS names
FROM (VALUES
    ('diagnoses', '', 'MRN,Code', 'mrn,code'),
    ('exclusions', '', 'MRN', 'mrn'),
    ('roster', 'payer_only',
     'medical_record_number__c,first_name__c,last_name__c,date_of_birth__c,insurance_type__c,secondary_insurance_type__c,home_phone__c,mobile_phone__c,email__c,street_address__c,streetadress2,city__c,state__c,postal_Code__c,provider_first_name__c,provider_last_name__c',
     'mrn,first_name,last_name,birth_date,primary_insurance,secondary_insurance,home_phone,cell_phone,email,address_line1,address_line2,city,state,zip,provider_first_name,provider_last_name'),
    ('roster', 'office_visit',
     'Patient Acct No,Patient First Name,Patient Last Name,Patient DOB,Primary Insurance Name,Secondary Insurance Name,Patient Home Phone,Patient Cell Phone,Patient E-mail,Patient Address Line 1,Patient Address Line 2,Patient City,Patient State,Patient ZIP Code,Appointment Provider Name,Appointment Date,Appointment Facility POS,Financial Class',
     'mrn,first_name,last_name,birth_date,primary_insurance,secondary_insurance,home_phone,cell_phone,email,address_line1,address_line2,city,state,zip,provider_name,appointment_date,appointment_facility_pos,financial_class'),
    ('roster', 'single_provider',
     'Patient Account Number,Patient Name,Patient DOB,Primary Insurance Name,Secondary Insurance Name,Patient Home Phone,Patient Cell Phone,Patient Email,Patient Full Address,Appointment Provider Name',
     'mrn,patient_name,birth_date,primary_insurance,secondary_insurance,home_phone,cell_phone,email,full_address,provider_name'),
    ('roster', 'named_site',
     'Patient Acct No,Patient First Name,Patient Last Name,Patient DOB,Primary Insurance Name,Secondary Insurance Name,Patient Home Phone,Patient Cell Phone,Patient E-mail,Patient Address Line 1,Patient Address Line 2,Patient City,Patient State,Patient ZIP Code,Appointment Provider Name,Appointment Date,Appointment Facility Name',
     'mrn,first_name,last_name,birth_date,primary_insurance,secondary_insurance,home_phone,cell_phone,email,address_line1,address_line2,city,state,zip,provider_name,appointment_date,appointment_facility_name'),
    ('roster', 'wide_codes',
     'Patient Chart Nbr,Pat First Name,Pat Last Name,Pat Birth Date,Pat Cv1 Plan Name,Pat Cv2 Plan Name,Pat Home Phone,Pat Home Phone Num,Pat Email,Pat Home Addr Line1,Pat Home Addr Line2,Pat Home Addr City,Pat Home Addr St,Pat Home Addr Zip,Pat Assigned Prov First Name,Pat Assigned Prov Last Name,Pat Def Diag 1 Code,Pat Def Diag 2 Code,Pat Def Diag 3 Code,Pat Def Diag 4 Code,Pat Last Vst Diagnosis Codes',
     'mrn,first_name,last_name,birth_date,primary_insurance,secondary_insurance,home_phone,cell_phone,email,address_line1,address_line2,city,state,zip,provider_first_name,provider_last_name,pat_def_diag_1_code,pat_def_diag_2_code,pat_def_diag_3_code,pat_def_diag_4_code,pat_last_vst_diagnosis_codes')
) AS layouts (kind, owner, header, names)
