"""End-to-end CLI tests, from CSV exports to the enrollment list. Patient data is synthetic."""

import csv
import json
from pathlib import Path

import pytest

from careroster import load_profiles
from careroster.cli import main

LAKESIDE = {
    "name": "lakeside",
    "layout": {
        "Chart No.": "mrn",
        "Given": "first_name",
        "Family": "last_name",
        "Plan": "primary_insurance",
        "Phone": "home_phone",
        "Mobile": "cell_phone",
        "Mail": "email",
        "Visit Type": None,
    },
    "primary": {"column": "primary_insurance", "like": ["Medicare%"]},
    "site": {"column": "visit_type", "not_like": ["Tele%"]},
    "diagnosis_table": True,
    "fixed_provider": {"name": "Kim Roe", "email": "roe@x.example"},
}
EXPORTS = {
    "roster_lakeside": [
        ",".join(LAKESIDE["layout"]),
        "007,ANN,LEE,Medicare B,(555) 010-0001,,,Office",
        "007,ANN,LEE,Medicare B,555-010-0009,,,Office",
        "008,BO,POE,Medicare B,,,,Telehealth",
        "009,AL,DOE,Medicare B,,,,Office",
    ],
    "patient_diagnoses": [
        "Facility,MRN,Code",
        *(f"lakeside,00{n},I10" for n in (7, 8, 9)),
    ],
    "exclusions": ["Facility,MRN", "lakeside,009"],
    "ccm_codes": ["Diagnoses", "I10"],
    "rpm_codes": ["Facility,Diagnoses", "lakeside,I10"],
    "device_rules": [
        "Facility,Diagnoses,Devices",
        "lakeside,I10,Pulse Oximeter",
        "lakeside,I10,Glucose Meter",
    ],
}


@pytest.fixture
def command(tmp_path):
    (tmp_path / "profiles.json").write_text(json.dumps([LAKESIDE]))
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path / "output")]
    return [
        "run",
        "screen_all_facilities",
        *path_args,
        "--profiles",
        str(tmp_path / "profiles.json"),
    ]


def test_screens_new_facility_from_profile_and_csv_exports(
    spark, tmp_path, command, capsys
):
    for table, lines in EXPORTS.items():
        (tmp_path / f"{table}.csv").write_text("\n".join(lines))
    assert (
        main(
            [
                *command,
                "--run-date",
                "2025-03-04",
                "--email-domain",
                "x.example",
                "--format",
                "csv",
            ]
        )
        == 0
    )

    parts = Path(capsys.readouterr().out.strip()).glob("*.csv")
    (row,) = [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]
    expected = {
        "facility": "lakeside",
        "row_id": "1",
        "first_name": "Ann",
        "home_phone": "5550100001",
        "email": "clinic+007@x.example",
        "provider_full_name": "Kim Roe",
        "enrollment_date": "2025-03-04",
        "rpm_device": "Pulse Oximeter",
    }
    assert expected.items() <= row.items()


def test_set_option_overrides_job_parameters(spark, awkward_dir, tmp_path, capsys):
    options = ["--facility", "named_site", "--set", "percent=100"]
    assert (
        main(
            [
                "run",
                "audit_sample",
                "--input",
                awkward_dir,
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        == 0
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 150


def test_run_fails_and_reports_missing_input_tables(spark, command, capsys):
    assert main(command) == 1
    assert "table roster_lakeside is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job"], "no job"),
        (["screen_all_facilities", "--facility", "nowhere"], "no profile for nowhere"),
        (["validate_lookups", "--facility", "payer_only"], "does not take facilities"),
        (
            ["keep_first", "--facility", "payer_only", "--facility", "named_site"],
            "one facility",
        ),
        (["screen_facility"], "one facility"),
        (["keep_first", "--poll-every", "1 minute"], "not a stream"),
        (["audit_sample", "--set", "size=5"], "percent, seed can"),
        (["screen_all_facilities", "--set", "republish=maybe"], "maybe"),
    ],
)
def test_rejects_invalid_options(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--input", "in", "--output", "out"])
    assert complaint in capsys.readouterr().err


def test_list_prints_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "screen_office_visit" in descriptions and all(
        text.endswith(".") for text in descriptions.values()
    )


@pytest.mark.parametrize(
    "change",
    [
        {"name": "../x"},
        {"code_columns": ["visit_type"]},
        {"directory_columns": ["email"]},
    ],
)
def test_rejects_invalid_profiles(tmp_path, change):
    (tmp_path / "profiles.json").write_text(json.dumps([LAKESIDE | change]))
    with pytest.raises(ValueError):
        load_profiles(str(tmp_path / "profiles.json"))
