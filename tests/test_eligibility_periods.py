"""Test backfilled eligibility periods against point-in-time screening. Patient data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import duckdb

from careroster.plans.screening.periods import backfill_eligibility_periods
from careroster.profiles import OFFICE_VISIT
from careroster.sql_definitions import build_job_sql
from tests.support import TABLE_COLUMNS, to_multiset, make_export_row, write_tables


def get_enrollments_as_of(folder, as_of_date):
    connection = duckdb.connect()
    for table, columns in TABLE_COLUMNS.items():
        relation = connection.read_parquet(str(Path(folder) / f"{table}.parquet"))
        as_of_filter = (
            f"loaded_at::DATE <= '{as_of_date}'" if "loaded_at" in columns else "true"
        )
        relation.filter(as_of_filter).create_view(table)
    enrollments = connection.sql(build_job_sql("screen_all_facilities"))
    return enrollments.select(
        "facility, mrn, ccm_qualified, rpm_qualified, rpm_device"
    ).fetchall()


def test_active_periods_match_point_in_time_screening(spark, sample_dir):
    periods = backfill_eligibility_periods(spark, sample_dir).collect()
    for day in [
        date(2023, 1, 9),
        date(2023, 4, 1),
        date(2023, 8, 31),
        date(2024, 6, 1),
    ]:
        active_periods = [
            row for row in periods if row.valid_from <= day < (row.valid_to or date.max)
        ]
        assert to_multiset(
            (*row[:2], *row[4:7]) for row in active_periods
        ) == to_multiset(get_enrollments_as_of(sample_dir, day))


def test_eligibility_change_closes_period_with_reason(spark, tmp_path, empty_dir):
    def make_visit(row_id, mrn, day, secondary="A"):
        loaded_at = datetime(2023, 1, day, 23)
        return make_export_row(
            OFFICE_VISIT, row_id, loaded_at, mrn=mrn, secondary_insurance=secondary
        )

    def make_patient_row(mrn, day, code=None):
        return base_row | {
            "mrn": mrn,
            "code": code,
            "loaded_at": datetime(2023, 1, day),
        }

    base_row = {"facility": "office_visit"}
    folder = write_tables(
        tmp_path,
        roster_office_visit=[
            *(make_visit(10, "a", 2), make_visit(11, "a", 4, None)),
            *(
                make_visit(22, "b", 1),
                make_visit(21, "b", 5, None),
                make_visit(20, "b", 7),
            ),
        ],
        patient_diagnoses=[
            make_patient_row("a", 3, "B,C"),
            make_patient_row("a", 5, "B"),
            make_patient_row("a", 6, "R"),
        ]
        + [make_patient_row("b", 1, "R")],
        exclusions=[make_patient_row("a", 9), make_patient_row("a", 12)],
        ccm_codes=[{"diagnoses": "B"}, {"diagnoses": "C"}],
        rpm_codes=[base_row | {"diagnoses": "R"}],
        device_rules=[base_row | {"row_id": 1, "diagnoses": "R", "devices": "Scale"}],
    )
    assert sorted(
        row[1:] for row in backfill_eligibility_periods(spark, folder).collect()
    ) == [
        ("a", date(2023, 1, 3), date(2023, 1, 6), "CCM", None, None, "changed"),
        ("a", date(2023, 1, 6), date(2023, 1, 9), "CCM", "RPM", "Scale", "excluded"),
        ("b", date(2023, 1, 1), date(2023, 1, 5), None, "RPM", "Scale", "rejected"),
        ("b", date(2023, 1, 7), None, None, "RPM", "Scale", None),
    ]
    assert backfill_eligibility_periods(spark, empty_dir).collect() == []
