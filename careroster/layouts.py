"""Column layouts of facility exports and their mappings to standard column names."""

from __future__ import annotations

import re

# Composite patient key: a medical record number (MRN) is unique only within a facility.
PATIENT = ["facility", "mrn"]

# Columns that identify a person across facilities.
NAME_AND_BIRTH = ("first_name", "last_name", "birth_date")

# Placeholder MRN that front desk staff use for all walk-in patients.
WALK_IN_MRN = "999999999"

STANDARD_COLUMNS = (
    "mrn",
    "first_name",
    "last_name",
    "birth_date",
    "primary_insurance",
    "secondary_insurance",
    "home_phone",
    "cell_phone",
    "email",
    "address_line1",
    "address_line2",
    "city",
    "state",
    "zip",
    "patient_name",
    "full_address",
    "provider_name",
    "provider_first_name",
    "provider_last_name",
)

# Each layout maps the source system's exact headers, in file order, to standard column names.
# A column mapped to None keeps its own name.
DIAGNOSES_LAYOUT = {"MRN": "mrn", "Code": "code"}

EXCLUSIONS_LAYOUT = {"MRN": "mrn"}

PAYER_ONLY_LAYOUT = {
    "medical_record_number__c": "mrn",
    "first_name__c": "first_name",
    "last_name__c": "last_name",
    "date_of_birth__c": "birth_date",
    "insurance_type__c": "primary_insurance",
    "secondary_insurance_type__c": "secondary_insurance",
    "home_phone__c": "home_phone",
    "mobile_phone__c": "cell_phone",
    "email__c": "email",
    "street_address__c": "address_line1",
    "streetadress2": "address_line2",
    "city__c": "city",
    "state__c": "state",
    "postal_Code__c": "zip",
    "provider_first_name__c": "provider_first_name",
    "provider_last_name__c": "provider_last_name",
}

_APPOINTMENT_LAYOUT = {
    "Patient Acct No": "mrn",
    "Patient First Name": "first_name",
    "Patient Last Name": "last_name",
    "Patient DOB": "birth_date",
    "Primary Insurance Name": "primary_insurance",
    "Secondary Insurance Name": "secondary_insurance",
    "Patient Home Phone": "home_phone",
    "Patient Cell Phone": "cell_phone",
    "Patient E-mail": "email",
    "Patient Address Line 1": "address_line1",
    "Patient Address Line 2": "address_line2",
    "Patient City": "city",
    "Patient State": "state",
    "Patient ZIP Code": "zip",
    "Appointment Provider Name": "provider_name",
    "Appointment Date": None,
}

OFFICE_VISIT_LAYOUT = {
    **_APPOINTMENT_LAYOUT,
    "Appointment Facility POS": None,
    "Financial Class": None,
}

NAMED_SITE_LAYOUT = {**_APPOINTMENT_LAYOUT, "Appointment Facility Name": None}

SINGLE_PROVIDER_LAYOUT = {
    "Patient Account Number": "mrn",
    "Patient Name": "patient_name",
    "Patient DOB": "birth_date",
    "Primary Insurance Name": "primary_insurance",
    "Secondary Insurance Name": "secondary_insurance",
    "Patient Home Phone": "home_phone",
    "Patient Cell Phone": "cell_phone",
    "Patient Email": "email",
    "Patient Full Address": "full_address",
    "Appointment Provider Name": "provider_name",
}

WIDE_CODES_LAYOUT = {
    "Patient Chart Nbr": "mrn",
    "Pat First Name": "first_name",
    "Pat Last Name": "last_name",
    "Pat Birth Date": "birth_date",
    "Pat Cv1 Plan Name": "primary_insurance",
    "Pat Cv2 Plan Name": "secondary_insurance",
    "Pat Home Phone": "home_phone",
    "Pat Home Phone Num": "cell_phone",
    "Pat Email": "email",
    "Pat Home Addr Line1": "address_line1",
    "Pat Home Addr Line2": "address_line2",
    "Pat Home Addr City": "city",
    "Pat Home Addr St": "state",
    "Pat Home Addr Zip": "zip",
    "Pat Assigned Prov First Name": "provider_first_name",
    "Pat Assigned Prov Last Name": "provider_last_name",
    "Pat Def Diag 1 Code": None,
    "Pat Def Diag 2 Code": None,
    "Pat Def Diag 3 Code": None,
    "Pat Def Diag 4 Code": None,
    "Pat Last Vst Diagnosis Codes": None,
}


def table_column(header: str) -> str:
    """Normalize a header to its table column name: lowercase, with `_` for spaces and hyphens."""
    return re.sub("[ -]", "_", header.lower())
