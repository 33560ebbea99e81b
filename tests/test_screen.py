"""Screening tests with hand-computed expected results. All patients and providers are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from careroster import InputFolder, MissingInputError, Provider, RunSettings, screen
from careroster.operators.schema import WORK_COLUMNS
from careroster.plans.screening import facilities
from careroster.plans.screening.inputs import check_inputs
from careroster.plans.screening.processed import ProcessedRoster
from careroster.plans.steps.tables import flagged_roster, reset_flags
from careroster.profiles import (
    NAMED_SITE,
    OFFICE_VISIT,
    PAYER_ONLY,
    SINGLE_PROVIDER,
    WIDE_CODES,
)
from tests.support import to_multiset, make_export_row, write_tables

# row_id -> (MRN, overrides for PASSING_VALUES, diagnosis codes, whether the row is rejected)
OFFICE_CASES = {
    1: ("001", {}, ["I10", "E11.9", "I10"], False),
    2: ("002", {}, ["I10"], True),
    3: ("001", {}, [], True),
    4: (None, {}, ["I10"], True),
    5: ("  ", {}, ["I10"], True),
    6: ("003", {"primary_insurance": None}, ["I10"], False),
    7: ("004", {"primary_insurance": ""}, ["I10"], True),
    8: ("005", {"primary_insurance": "MEDICARE"}, ["I10"], True),
    9: ("005", {}, [], True),
    10: ("006", {"secondary_insurance": "Tricare East"}, ["I10"], True),
    11: ("007", {"secondary_insurance": "TRICARE EAST"}, ["I10"], False),
    12: ("008", {"secondary_insurance": None}, ["I10"], True),
    13: ("009", {"secondary_insurance": " "}, ["I10"], False),
    14: ("010", {"appointment_facility_pos": "22"}, ["I10"], True),
    15: ("011", {"appointment_facility_pos": None}, ["I10"], False),
    16: ("012", {}, ["N18.3", "N18.3"], True),
    17: ("013", {"cell_phone": "555-019-0002"}, ["N18.3", "E78.5"], False),
    18: ("014", {}, ["J44.9"], False),
    19: ("015", {}, ["E66.9"], False),
    20: ("016", {}, [], True),
    21: ("017", {}, ["i10", "E119"], True),
}
PASSING_VALUES = {
    "first_name": "MARY ANN",
    "primary_insurance": "Medicare Part B",
    "secondary_insurance": "MEDIGAP",
    "appointment_facility_pos": "11",
    "home_phone": "(555) 010-0001",
    "cell_phone": "",
}
DEVICE_RULES = [
    ("I10", "Blood Pressure Monitor", "Weight"),
    ("E11.9", "Glucose Meter", "Oxygen Satuation"),
    ("J44.9", "Pulse Oximeter", "Oxygen Saturation"),
    ("N18.3", "Glucose Meter", "Blood Glucose"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    program_facilities = ("office_visit", "single_provider", "named_site", "wide_codes")
    rules = [
        (facility, *rule) for facility in program_facilities for rule in DEVICE_RULES
    ]
    provider_fields = {"provider_first_name": "Kim", "provider_last_name": "Roe"}
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        roster_office_visit=[
            make_export_row(OFFICE_VISIT, row_id, mrn=mrn, **PASSING_VALUES | overrides)
            for row_id, (mrn, overrides, _, _) in reversed(OFFICE_CASES.items())
        ],
        roster_named_site=[
            make_export_row(
                NAMED_SITE,
                1,
                mrn="001",
                home_phone="(555) 010-0001",
                appointment_facility_name="Main Clinic",
            ),
            make_export_row(
                NAMED_SITE,
                2,
                mrn="003",
                cell_phone="555-019-0002",
                appointment_facility_name="Annex",
            ),
            make_export_row(
                NAMED_SITE, 3, mrn="004", home_phone="555-0100", cell_phone="--"
            ),
        ],
        roster_single_provider=[
            make_export_row(
                SINGLE_PROVIDER, 1, mrn="001", secondary_insurance="MEDICAID"
            )
        ],
        roster_wide_codes=[
            make_export_row(
                WIDE_CODES,
                1,
                mrn="1",
                pat_def_diag_2_code="I10",
                pat_last_vst_diagnosis_codes="E11.9, I10",
                **provider_fields,
            ),
            make_export_row(
                WIDE_CODES,
                2,
                mrn="1",
                pat_def_diag_1_code="E11.9",
                provider_last_name="Roe",
            ),
            make_export_row(WIDE_CODES, 3, mrn="3", pat_def_diag_4_code=" J44 .9"),
            make_export_row(WIDE_CODES, 4),
        ],
        patient_diagnoses=[
            {"facility": facility, "mrn": mrn, "code": code}
            for facility in program_facilities[:3]
            for mrn, _, codes, _ in OFFICE_CASES.values()
            for code in codes
        ],
        exclusions=[
            {"facility": "office_visit", "mrn": mrn} for mrn in ("002", "002", None)
        ]
        + [{"facility": "payer_only", "mrn": "001"}],
        ccm_codes=[{"diagnoses": code} for code in ("E11.9", "E78.5", "I10", "N18.3")],
        rpm_codes=[
            {"facility": facility, "diagnoses": code}
            for facility in program_facilities
            for code in ("E11.9", "E66.9", "I10", "J44.9")
        ],
        device_rules=[
            dict(
                zip(
                    ("row_id", "facility", "diagnoses", "devices", "data_point"),
                    (row_id, *rule),
                )
            )
            for row_id, rule in enumerate(rules)
        ],
        providers=[
            {
                "row_id": 9,
                "facility": "wide_codes",
                "provider_name": "Kim Roe",
                "email": "late@x.example",
            },
            {
                "row_id": 2,
                "facility": "wide_codes",
                "provider_name": "Kim Roe",
                "signature": "K. Roe",
            },
        ],
    )


def processed(spark, folder, profile, **options):
    tables = InputFolder(spark, folder)
    return {
        row.row_id: row
        for row in screen(
            tables[profile.roster_table], tables, profile, **options
        ).collect()
    }


@pytest.fixture(scope="module")
def office(spark, folder):
    return processed(spark, folder, OFFICE_VISIT)


@pytest.fixture(scope="module")
def wide(spark, folder):
    return processed(spark, folder, WIDE_CODES)


def test_rules_reject_only_expected_rows(office):
    assert {row_id: row.delete for row_id, row in office.items()} == {
        row_id: case[3] for row_id, case in OFFICE_CASES.items()
    }


def test_assigns_programs_and_devices(office):
    def get_program_fields(row):
        return row.ccm_qualified, row.rpm_qualified, row.rpm_device, row.rpm_data_point

    assert get_program_fields(office[1]) == (
        "CCM",
        "RPM",
        "Blood Pressure Monitor",
        "Blood Pressure",
    )
    assert get_program_fields(office[17]) == ("CCM", None, None, None)
    assert get_program_fields(office[18]) == (
        None,
        "RPM",
        "Pulse Oximeter",
        "Oxygen Saturation",
    )
    assert get_program_fields(office[19]) == (None, "RPM", None, None)
    assert office[19].rpm_monitoring_reason == "Monitoring Physiological Data"
    assert office[17].rpm_monitoring_reason is None


def test_rejected_rows_are_still_enriched(office):
    assert (
        office[3].combined_diagnoses == office[3].ccm_filtered_diagnoses == "E11.9, I10"
    )
    assert office[5].combined_diagnoses == "I10"
    assert office[4].combined_diagnoses is office[20].combined_diagnoses is None
    assert office[4].email == "clinic+@example.org"


def test_cell_phone_takes_precedence_and_keeps_punctuation(office):
    assert (office[1].first_name, office[1].home_phone) == ("Mary ann", "5550100001")
    assert office[17].home_phone == "555-019-0002"


def test_profile_can_normalize_both_phone_columns(spark, folder):
    phones = {
        row_id: (row.home_phone, row.cell_phone)
        for row_id, row in processed(spark, folder, NAMED_SITE).items()
    }
    assert phones == {
        1: ("(555) 0100001", None),
        2: ("5550190002", "5550190002"),
        3: ("5550100", ""),
    }


def test_wide_format_codes_are_combined_per_row(wide):
    actual = {
        row_id: (row.combined_diagnoses, row.rpm_data_point, row.rpm_device)
        for row_id, row in wide.items()
    }
    assert actual == {
        1: ("E11.9, I10", "Weight", None),
        2: ("E11.9", "Oxygen Satuation", "Pulse Oximeter"),
        3: ("J44.9", "Oxygen Saturation", "Pulse Oximeter"),
        4: (None, None, None),
    }


def test_provider_lookup_takes_email_and_signature_from_earliest_record(wide):
    assert (wide[1].provider_email, wide[1].provider_signature) == (None, "K. Roe")
    assert wide[2].provider_full_name is wide[2].provider_signature is None


def test_run_settings_site_and_provider_are_configurable(spark, folder):
    settings = RunSettings(date(2025, 6, 1), "north", "x.example")
    annex_df = facilities.screen_named_site(
        spark, folder, settings=settings, site="Annex"
    )
    assert to_multiset(annex_df.select("email", "enrollment_date")) == to_multiset(
        [("north+003@x.example", "2025-06-01"), ("north+004@x.example", "2025-06-01")]
    )
    row = facilities.screen_single_provider(
        spark, folder, provider=Provider("Al Poe", "al@x.example")
    ).first()
    assert (row.provider_full_name, row.provider_email) == ("Al Poe", "al@x.example")


def test_profile_can_override_email_prefix(spark, folder):
    rows = processed(spark, folder, replace(SINGLE_PROVIDER, email_prefix="solo"))
    assert rows[1].email == "solo+001@example.org"


def test_unknown_columns_pass_through_regardless_of_name(spark, folder):
    tables = InputFolder(spark, folder)
    extra_cols = {
        name: lit(name) for name in ("facility", "Duplicate", "codes", "Ins. No `2`")
    }
    result_df = screen(
        tables["roster_office_visit"].withColumns(extra_cols), tables, OFFICE_VISIT
    )
    assert result_df.columns == [
        "row_id",
        "loaded_at",
        *OFFICE_VISIT.columns,
        *extra_cols,
        *WORK_COLUMNS,
    ]
    assert all(row[name] == name for row in result_df.collect() for name in extra_cols)


def test_rescreening_overwrites_stale_flags(spark, folder, office):
    tables = InputFolder(spark, folder)
    screened_df = screen(tables["roster_office_visit"], tables, OFFICE_VISIT)
    stale_df = screened_df.withColumns(
        {"delete": lit(True), "ccm_qualified": lit("CCM")}
    )
    assert to_multiset(screen(stale_df, tables, OFFICE_VISIT)) == to_multiset(
        office.values()
    )


@pytest.mark.parametrize(
    "profile", [OFFICE_VISIT, WIDE_CODES], ids=lambda profile: profile.name
)
def test_results_are_independent_of_inline_threshold_and_partitioning(
    spark, awkward_dir, salted, monkeypatch, profile
):
    tables = InputFolder(spark, awkward_dir)
    expected = to_multiset(screen(tables[profile.roster_table], tables, profile))

    monkeypatch.setattr("careroster.operators.programs.INLINE_ENTRIES", 3)
    in_memory_tables = {
        name: spark.createDataFrame(tables[name].toArrow(), tables[name].schema)
        for name in tables
    }
    repartitioned_df = in_memory_tables[profile.roster_table].repartition(7)
    assert to_multiset(screen(repartitioned_df, in_memory_tables, profile)) == expected


def test_flags_are_stored_and_cleared_after_delivery(spark, folder, office, tmp_path):
    delivered_df = facilities.screen_office_visit(
        spark, folder, output_dir=str(tmp_path)
    )
    store = ProcessedRoster(spark, str(tmp_path), OFFICE_VISIT)

    assert sorted(row.row_id for row in delivered_df.collect()) == [
        1,
        6,
        11,
        13,
        15,
        17,
        18,
        19,
    ]
    flagged_df = store.versions.read(store.versions.parts()[:1])
    assert dict(flagged_df.select("row_id", "delete").collect()) == {
        row_id: row.delete for row_id, row in office.items()
    }
    assert {row.row_id: row.asDict() for row in store.read().collect()} == {
        row_id: row.asDict() | {"delete": False} for row_id, row in office.items()
    }


@pytest.mark.parametrize(
    "profile", [OFFICE_VISIT, NAMED_SITE], ids=lambda profile: profile.name
)
def test_reset_clears_only_delete_flag_without_rewriting_rows(
    spark, sample_dir, tmp_path, profile
):
    cleared_df = reset_flags(
        spark, sample_dir, output_dir=str(tmp_path), profile=profile
    )
    flagged_df = flagged_roster(spark, sample_dir, profile=profile)
    assert to_multiset(cleared_df) == to_multiset(
        flagged_df.withColumn("delete", lit(False))
    )
    assert ProcessedRoster(spark, str(tmp_path), profile).versions.latest().isEmpty()


def test_job_accepts_dataframes_as_input(spark, folder):
    tables = dict(InputFolder(spark, folder))
    tables["exclusions"] = tables["exclusions"].where("mrn IS NULL")
    assert "002" in {
        row.mrn for row in facilities.screen_office_visit(spark, tables).collect()
    }


def test_input_validation_reports_all_missing_tables_and_columns(spark, folder):
    tables = dict(InputFolder(spark, folder))
    del tables["ccm_codes"]
    tables["providers"] = tables["providers"].drop("email")
    tables["roster_office_visit"] = tables["roster_office_visit"].drop(
        "patient_acct_no"
    )
    with pytest.raises(MissingInputError) as exc_info:
        check_inputs(tables, [PAYER_ONLY, OFFICE_VISIT, NAMED_SITE])
    assert exc_info.value.problems == [
        "providers lacks column email",
        "roster_office_visit lacks column mrn",
        "table ccm_codes is missing",
    ]
