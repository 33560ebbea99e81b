"""Test jobs on small datasets against hand-calculated results. All patient data is synthetic."""

from datetime import date, datetime

import pytest

from careroster import MissingInputError
from careroster.catalog import jobs
from careroster.profiles import OFFICE_VISIT, PAYER_ONLY
from tests.support import LOADED_AT, to_multiset, make_export_row, write_tables

JOBS = jobs()
DEFAULT_FACILITY = {"facility": "office_visit"}
LOOKUP_TABLES = {
    "ccm_codes": [{"diagnoses": code} for code in ("A.1", "B", "C", "C")],
    "rpm_codes": [DEFAULT_FACILITY | {"diagnoses": code} for code in ("R", "S")],
}


@pytest.fixture
def check(spark, tmp_path):
    """Run a job on LOOKUP_TABLES plus the given tables and assert on selected output columns."""

    def assert_job_output(job_name, columns, expected, where="true", **tables):
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path, **LOOKUP_TABLES | tables)
        )
        assert to_multiset(
            result_df.where(where).select(*columns.split())
        ) == to_multiset(expected)

    return assert_job_output


def make_timestamp(month, day, hour=0):
    return datetime(2023, month, day, hour)


def make_diagnosis_row(mrn, code, noted_at=LOADED_AT, loaded_at=LOADED_AT):
    return DEFAULT_FACILITY | {
        "mrn": mrn,
        "code": code,
        "noted_at": noted_at,
        "loaded_at": loaded_at,
    }


def charts(*patient_codes):
    """Build one diagnosis row per comma-separated code string, with sequential MRNs from 1."""
    return [
        make_diagnosis_row(str(mrn), codes)
        for mrn, codes in enumerate(patient_codes, start=1)
    ]


def make_visit_row(row_id, mrn, loaded_at=LOADED_AT, **values):
    values = {"mrn": mrn, "secondary_insurance": "Gap"} | values
    return make_export_row(OFFICE_VISIT, row_id, loaded_at, **values)


def make_payer_row(row_id, mrn, loaded_at=LOADED_AT, **values):
    values = {"mrn": mrn, "secondary_insurance": "Gap"} | values
    return make_export_row(PAYER_ONLY, row_id, loaded_at, **values)


def excluded(mrn, facility="office_visit", loaded_at=LOADED_AT):
    return {"facility": facility, "mrn": mrn, "loaded_at": loaded_at}


def test_screen_payer_only(check):
    provider_fields = {"provider_first_name": "Kim", "provider_last_name": "Roe"}
    provider_row = {"facility": "payer_only", "provider_name": "Kim Roe"}
    rows = [
        make_payer_row(
            1,
            "a",
            first_name="éVA MAE",
            home_phone="(555) 010-0001",
            email="",
            **provider_fields,
        ),
        make_payer_row(2, "a"),
        make_payer_row(3, "b", primary_insurance="MEDICARE A AND B "),
        make_payer_row(4, "b", primary_insurance="MEDICARE A AND B"),
        make_payer_row(5, "c", secondary_insurance="SC MEDICAID"),
        make_payer_row(
            6,
            "d",
            secondary_insurance="CHAMPVA",
            cell_phone="555-0002",
            email="d@x.example",
        ),
        make_payer_row(7, "e", secondary_insurance=""),
        make_payer_row(8, "f"),
        make_payer_row(9, " "),
        make_payer_row(10, "\t", provider_first_name="Kim"),
    ]
    check(
        "screen_payer_only",
        "row_id first_name home_phone email provider_full_name provider_email",
        [
            (
                1,
                "Éva mae",
                "5550100001",
                "clinic+a@example.org",
                "Kim Roe",
                "first@x.example",
            ),
            (6, None, "555-0002", "d@x.example", None, None),
            (10, None, None, "clinic+\t@example.org", None, None),
        ],
        roster_payer_only=rows,
        exclusions=[excluded("f", "payer_only"), excluded("a")],
        providers=[
            provider_row | {"row_id": 9, "email": "second@x.example"},
            provider_row | {"row_id": 4, "email": "first@x.example"},
        ],
    )


def test_upsert_enrollments(check):
    ineligible = {"secondary_insurance": "TRICARE"}
    rows = [
        *(
            make_payer_row(1, "lapses", make_timestamp(1, 5)),
            make_payer_row(2, "lapses", make_timestamp(2, 5), **ineligible),
        ),
        *(
            make_payer_row(3, "waits", make_timestamp(1, 5), **ineligible),
            make_payer_row(4, "waits", make_timestamp(1, 6)),
        ),
        *(
            make_payer_row(5, "waits", make_timestamp(2, 5)),
            make_payer_row(6, "absent", make_timestamp(1, 31, 23)),
        ),
        *(
            make_payer_row(7, "barred", make_timestamp(1, 5)),
            make_payer_row(8, "barred", make_timestamp(2, 1)),
        ),
    ]
    check(
        "upsert_enrollments",
        "mrn row_id enrollment_date status updates",
        [
            ("lapses", 2, date(2023, 1, 31), "lapsed", 1),
            ("waits", 5, date(2023, 2, 28), "active", 0),
            ("absent", 6, date(2023, 1, 31), "active", 0),
            ("barred", 8, date(2023, 1, 31), "lapsed", 1),
        ],
        roster_payer_only=rows,
        exclusions=[
            excluded(mrn, "payer_only", make_timestamp(2, 28))
            for mrn in ("barred", "absent")
        ],
    )


def test_rescreen_after_reset(check):
    cutoff = make_timestamp(7, 1)
    check(
        "rescreen_after_reset",
        "row_id first_delete delete change",
        [
            (1, True, False, "gained"),
            (2, False, True, "lost"),
            (3, False, False, "same"),
            (4, None, True, "new"),
        ],
        roster_office_visit=[
            *(make_visit_row(n, str(n)) for n in (1, 2, 3)),
            make_visit_row(4, "3", cutoff),
        ],
        patient_diagnoses=[
            *charts("B", "R", "R"),
            make_diagnosis_row("1", "C", loaded_at=cutoff),
        ],
        exclusions=[excluded("2", loaded_at=cutoff)],
    )


def test_rescreen_after_reset_raises_on_missing_table(spark):
    with pytest.raises(MissingInputError, match="table exclusions is missing"):
        JOBS["rescreen_after_reset"](spark, {})


def test_qualification_at_visit_looks_back_179_days(check):
    visit_dates = [
        "2022-12-31",
        "2023-01-01",
        "2023-06-29",
        "2023-06-30",
        "2023-02-30",
        "2023-1-2",
    ]
    check(
        "qualification_at_visit",
        "row_id ccm_count qualified",
        [(0, 0, False), (1, 1, False), (2, 2, True), (3, 1, False)],
        roster_office_visit=[
            make_visit_row(n, "1", appointment_date=day)
            for n, day in enumerate(visit_dates)
        ],
        patient_diagnoses=[
            make_diagnosis_row("1", "B", make_timestamp(1, 1, 23)),
            make_diagnosis_row("1", "C", make_timestamp(3, 1)),
            make_diagnosis_row("1", "R", None),
        ],
    )


def test_grow_rpm_list_breaks_ties_by_code(check):
    check(
        "grow_rpm_list",
        "pick code gained covered",
        [(1, "B", 2, 4), (2, "A.1", 1, 5), (3, "C", 1, 6)],
        patient_diagnoses=charts("R,C", "S,C", "B,C", "B,B", "C", "A.1", "Z"),
    )


def test_first_qualification_dates_break_ties_by_code(check):
    check(
        "first_qualification_dates",
        "program deciding_code qualified_on known_on",
        [
            ("CCM", "A.1", date(2023, 2, 1), date(2023, 4, 1)),
            ("RPM", "R", date(2023, 2, 1), date(2023, 3, 1)),
        ],
        patient_diagnoses=[
            make_diagnosis_row("1", "C", make_timestamp(1, 1), make_timestamp(5, 1)),
            make_diagnosis_row("1", "B,S", make_timestamp(2, 1), make_timestamp(3, 1)),
            make_diagnosis_row(
                "1", "R, A.1", make_timestamp(2, 1), make_timestamp(4, 1)
            ),
            make_diagnosis_row("1", "B,C,S", None, make_timestamp(1, 1)),
        ],
    )


def test_provider_panels_assigns_same_rank_to_ties(check):
    surnames = ["Roe", "Roe", "roe", "roe", None]
    check(
        "provider_panels",
        "provider patients panel_rank",
        [("Kim Roe", 2, 1), ("Kim roe", 2, 1), ("", 1, 3)],
        roster_payer_only=[
            make_payer_row(
                n, str(n), provider_first_name="Kim", provider_last_name=surname
            )
            for n, surname in enumerate(surnames)
        ],
    )


def test_length_audit_flags_values_one_char_over_limit(check):
    max_length_code = "é" * 252
    oversized_code = "é" * 253
    check(
        "length_audit",
        "row_id column_name value_length width",
        [
            (2, "ccm_filtered_diagnoses", 256, 255),
            (4, "combined_diagnoses", 10_001, 10_000),
        ],
        roster_office_visit=[make_visit_row(n, str(n)) for n in (1, 2, 3, 4)],
        patient_diagnoses=charts(
            f"B,{max_length_code},B,Z",
            f"B,{oversized_code}",
            "B," + "x" * 9997,
            "y" * 10_001,
        ),
        ccm_codes=[
            {"diagnoses": code} for code in ("B", max_length_code, oversized_code)
        ],
    )


def test_assign_devices_uses_first_matching_rule(check):
    rules = [
        (1, "B", "Scale"),
        (2, "S", None),
        (3, "R", "Glucose Meter"),
        (4, "R", "Cuff"),
    ]
    check(
        "assign_devices",
        "mrn rule_row_id rpm_data_point device_options other_devices",
        [
            ("1", 3, "Blood Glucose", 2, "Cuff"),
            ("2", 2, None, 2, "Cuff, Glucose Meter"),
        ],
        patient_diagnoses=charts("B,R", "R,S", "B"),
        device_rules=[
            DEFAULT_FACILITY | dict(zip(("row_id", "diagnoses", "devices"), rule))
            for rule in rules
        ],
    )


def test_near_miss_codes(check):
    check(
        "near_miss_codes",
        "mrn program exact_matches loose_matches suspect_codes",
        [("1", "CCM", 1, 2, "A1, a.1"), ("3", "RPM", 0, 1, "r;")],
        patient_diagnoses=charts("B,a.1,A1", "B,b", "r;", "r,S"),
    )


def test_code_list_impact(check):
    check(
        "code_list_impact",
        "code patients qualified would_lose",
        [
            ("A.1", 1, 1, 0),
            ("B", 3, 2, 1),
            ("C", 2, 2, 1),
            ("R", 1, 1, 1),
            ("S", 0, 0, 0),
        ],
        patient_diagnoses=charts("A.1,B,C", "B,C,C", "B,R"),
    )


def test_comorbidity_pairs(check):
    check(
        "comorbidity_pairs",
        "code_a code_b patients patients_a patients_b lift",
        [("B", "C", 2, 3, 2, 2 * 4 / (3 * 2))],
        patient_diagnoses=charts("C,B,B", "B,C", "B", "A.1", "R"),
    )


def test_insurance_history_creates_new_version_when_coverage_resumes(check):
    plans = ["X", "X", None, "X"]
    check(
        "insurance_history",
        "version primary_insurance first_row_id row_count valid_from valid_to",
        [
            (1, "X", 1, 2, date(2023, 1, 1), date(2023, 3, 1)),
            (2, None, 3, 1, date(2023, 3, 1), date(2023, 4, 1)),
            (3, "X", 4, 1, date(2023, 4, 1), None),
        ],
        roster_payer_only=[
            make_payer_row(n, "1", make_timestamp(n, 1), primary_insurance=plan)
            for n, plan in enumerate(plans, 1)
        ],
    )


def test_monthly_roster_changes(check):
    patient_months = [("a", 1), ("a", 1), ("b", 1), ("a", 2), ("c", 2), ("a", 4)]
    check(
        "monthly_roster_changes",
        "patients first_seen continuing returned dropped known_patients",
        [(2, 2, 0, 0, 0, 2), (2, 1, 1, 0, 1, 3), (1, 0, 0, 1, 0, 3)],
        roster_payer_only=[
            make_payer_row(n, mrn, make_timestamp(month, 9))
            for n, (mrn, month) in enumerate(patient_months)
        ],
    )


def test_best_patient_record_takes_address_from_single_row(check):
    check(
        "best_patient_record",
        "row_count first_name email address_line1 city",
        [(3, "Anne", "a@x.example", "2 New St", None)],
        roster_payer_only=[
            make_payer_row(
                1,
                "1",
                first_name="Ann",
                email="a@x.example",
                address_line1="1 Old",
                city="A",
            ),
            make_payer_row(2, "1", first_name="Anne", address_line1="2 New St"),
            make_payer_row(3, "1", first_name=" ", email="", city="C"),
        ],
    )


def test_duplicate_conflicts(check):
    check(
        "duplicate_conflicts",
        "mrn kept_row_id verdict",
        [
            ("1", 1, "identity_conflict"),
            ("2", 3, "insurance_conflict"),
            ("3", 5, "harmless"),
        ],
        roster_payer_only=[
            make_payer_row(1, "1", last_name="Lee", birth_date="1950-01-01"),
            make_payer_row(2, "1", last_name="Roe", birth_date="1951-01-01"),
            make_payer_row(3, "2", last_name="Lee"),
            make_payer_row(4, "2", last_name="Roe", secondary_insurance="gap"),
            *(
                make_payer_row(5, "3"),
                make_payer_row(6, "3", secondary_insurance=" "),
                make_payer_row(7, "4"),
            ),
        ],
    )


def test_exclusion_near_misses(check):
    check(
        "exclusion_near_misses",
        "mrn first_row_id roster_rows spellings excluded_as",
        [("00a1", 1, 2, 2, " A1")],
        roster_office_visit=[
            make_visit_row(1, "00a1"),
            make_visit_row(2, "00a1"),
            make_visit_row(3, "0a1"),
            make_visit_row(4, "00"),
        ],
        exclusions=[excluded(mrn) for mrn in ("0a1", " A1", " A1", "0")],
    )


def test_orphan_records(check):
    check(
        "orphan_records",
        "mrn problem roster_rows diagnosis_rows exclusion_rows",
        [("01", "no_diagnoses", 1, 0, 0), ("1", "not_on_roster", 0, 1, 1)],
        roster_office_visit=[make_visit_row(1, "01"), make_visit_row(2, "2")],
        roster_payer_only=[make_payer_row(1, "1")],
        patient_diagnoses=charts("B", None),
        exclusions=[excluded("1")],
    )


REJECTION_TABLES = {
    "roster_office_visit": [
        *(
            make_visit_row(1, "1", primary_insurance="Other", secondary_insurance=""),
            make_visit_row(2, "1"),
        ),
        *(
            make_visit_row(3, "1"),
            make_visit_row(4, "2"),
            make_visit_row(5, "3"),
            make_visit_row(6, "4"),
        ),
    ],
    "patient_diagnoses": charts("R", "R", "R", "B"),
    "exclusions": [excluded("2")],
}


def test_screening_funnel(check):
    check(
        "screening_funnel",
        "rule_name rows_in rows_removed rows_flagged sole_reason",
        [
            ("excluded", 6, 1, 1, 1),
            ("duplicate", 5, 2, 2, 2),
            ("blank_mrn", 3, 0, 0, 0),
            ("bad_primary", 3, 1, 1, 0),
            ("bad_secondary", 2, 0, 1, 0),
            ("wrong_site", 2, 0, 0, 0),
            ("no_program", 2, 1, 1, 1),
        ],
        where="facility = 'office_visit'",
        **REJECTION_TABLES,
    )


def test_lost_to_first_row(check):
    columns = "mrn first_row_id first_reason passing_row_id passing_rows"
    check(
        "lost_to_first_row",
        columns,
        [("1", 1, "bad_primary", 2, 2)],
        **REJECTION_TABLES,
    )


SCHEMA_DRIFT_DELIVERY = DEFAULT_FACILITY | {
    "file_id": 1,
    "kind": "roster",
    "content": "Patient Acct No,Patient City,mrn,Patient City,patient dob\n1,A,2,B,\nshort\n",
}


def test_conform_file_headers(check):
    column_names = ["Patient Acct No", "city", "mrn", "Patient City", "patient dob"]
    expected = [
        (position, name, name == "city")
        for position, name in enumerate(column_names, start=1)
    ]
    check(
        "conform_file_headers",
        "position column_name renamed",
        expected,
        csv_files=[SCHEMA_DRIFT_DELIVERY],
    )


def test_import_drifted_rosters(check):
    check(
        "import_drifted_rosters",
        "record_no mrn city birth_date other_fields",
        [(1, "2", "A", None, "Patient Acct No=1|Patient City=B|patient dob=")],
        csv_files=[SCHEMA_DRIFT_DELIVERY],
    )
