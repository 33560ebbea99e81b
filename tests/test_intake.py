"""Tests for ingesting deliveries from a directory of CSV files and quarantining invalid data."""

import re
import shutil

import pytest

from careroster.catalog import jobs
from careroster.operators.schema import WORK_COLUMNS
from careroster.plans.intake import store as intake_store
from careroster.plans.intake.conform import conform_rosters
from careroster.plans.intake.imports import resume_file_import
from careroster.plans.intake.store import IntakeStore
from careroster.sources.storage import StoredTable
from careroster.sources.tables import InputFolder
from tests.support import (
    assert_matches_sql,
    to_multiset,
    write_delivery,
    query_duckdb,
    list_committed_parts,
    find_plan_nodes,
    recorded_plans,
    session_settings,
    fetch_view_rows,
)


@pytest.fixture(scope="module")
def loose_dir(awkward_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("loose") / "input"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns("csv_files.parquet")
    )
    for *delivery_key, content in query_duckdb(
        awkward_dir, "SELECT facility, kind, file_id, content FROM csv_files"
    ).fetchall():
        write_delivery(input_dir, *delivery_key, (content or "").encode())
    return str(input_dir)


@pytest.mark.parametrize(
    "name",
    [
        "import_roster_files",
        "import_lookup_files",
        "import_drifted_rosters",
        "resume_file_import",
        "screen_delivered_files",
    ],
)
def test_csv_directory_and_parquet_table_produce_same_results(
    spark, awkward_dir, loose_dir, name
):
    assert_matches_sql(jobs()[name](spark, loose_dir), name, awkward_dir)


def test_bad_files_and_records_are_quarantined_with_reason_and_content(spark, tmp_path):
    # The malformed files are synthetic.
    contents = [
        b"MRN,Code\n1,A\n2\n\n3,B,C\n4,\n",
        b"\n",
        b'MRN,Code\n1,"A',
        b"Code,MRN\nA,1",
        b"MRN,Code\n\xe9,A",
    ]
    for file_id, content in enumerate(contents, start=1):
        write_delivery(tmp_path, "office_visit", "diagnoses", file_id, content)
    store = IntakeStore(spark, str(tmp_path / "out"))
    store.load(InputFolder(spark, tmp_path)["csv_files"])

    assert to_multiset(store.records("diagnoses").drop("facility")) == to_multiset(
        [(1, 1, "1", "A"), (1, 4, "4", None)]
    )
    quarantine = store.quarantine().selectExpr(
        "file_id", "record_no", "reason", "binary(content)"
    )
    assert sorted(quarantine.collect()) == [
        (1, 2, "bad_field_count", b"2"),
        (1, 3, "bad_field_count", b"3,B,C"),
        (2, 0, "empty", contents[1]),
        (3, 0, "bad_quoting", contents[2]),
        (4, 0, "bad_header", contents[3]),
        (5, 0, "bad_encoding", contents[4]),
    ]


def test_roster_import_quarantines_every_invalid_file_and_record(
    spark, awkward_dir, tmp_path
):
    jobs()["import_roster_files"](spark, awkward_dir, output_dir=str(tmp_path))
    expected = []
    for file in fetch_view_rows(awkward_dir, "validate_deliveries"):
        if file["kind"] == "roster":
            reasons = (
                ["bad_field_count"] * file["bad_records"]
                if file["status"] == "ok"
                else [file["status"]]
            )
            expected += [(file["file_id"], reason) for reason in reasons]
    quarantine = StoredTable(spark, f"{tmp_path}/imported_rosters/quarantine").latest()
    assert to_multiset(quarantine.select("file_id", "reason")) == to_multiset(expected)


def test_missing_or_duplicate_file_id_is_quarantined_once(spark, tmp_path):
    def run_import():
        ledger = resume_file_import(
            spark, str(tmp_path), output_dir=output_dir, sittings=1
        )
        return to_multiset(
            ledger.select("file_id", "facility", "outcome", "stored_records")
        )

    output_dir = str(tmp_path / "out")
    write_delivery(tmp_path, "payer_only", "exclusions", 1, b"MRN\n1")
    write_delivery(tmp_path, "office_visit", "exclusions", "latest", b"MRN\n2")
    first_run_rows = [
        (1, "payer_only", "loaded", 1),
        (None, "office_visit", "rejected", 0),
    ]
    assert run_import() == to_multiset(first_run_rows)

    write_delivery(tmp_path, "named_site", "exclusions", 1, b"MRN\n3")
    write_delivery(tmp_path, "named_site", "exclusions", 2, b"MRN\n3")
    write_delivery(tmp_path, "wide_codes", "exclusions", 2, b"MRN\n4")
    duplicates = [(1, "named_site", "rejected", 0), (2, "wide_codes", "rejected", 0)]
    assert run_import() == to_multiset(
        [*first_run_rows, *duplicates, (2, "named_site", "loaded", 1)]
    )
    assert to_multiset(
        IntakeStore(spark, output_dir).quarantine().select("reason", "content")
    ) == to_multiset(
        [
            ("no_number", "MRN\n2"),
            ("repeated_number", "MRN\n3"),
            ("repeated_number", "MRN\n4"),
        ]
    )


def test_small_batches_avoid_shuffling_content_and_compact_ledger(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake_store, "BATCH_FILES", 15)
    monkeypatch.setattr(intake_store, "LEDGER_PARTS", 2)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), recorded_plans(spark) as plans:
        ledger = resume_file_import(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(ledger, "resume_file_import", awkward_dir)
    shuffles = [node for plan in plans for node in find_plan_nodes(plan, "Exchange")]
    assert shuffles and not any(
        re.search(r"\b(content|text|fields)#", node) for node in shuffles
    )

    ledger_files = IntakeStore(spark, str(tmp_path)).ledger().inputFiles()
    active_parts = {file.rsplit("/", 1)[0] for file in ledger_files}
    assert (
        len(active_parts) <= 2 < len(list_committed_parts(tmp_path / "intake/ledger"))
    )


def test_csv_file_already_in_ledger_is_not_reread(spark, tmp_path):
    store = IntakeStore(spark, str(tmp_path / "out"))
    write_delivery(tmp_path, "payer_only", "exclusions", 1, b"MRN\n1")
    store.load(InputFolder(spark, tmp_path)["csv_files"])
    write_delivery(tmp_path, "payer_only", "exclusions", 2, b"MRN\n2")
    files_df = InputFolder(spark, tmp_path)["csv_files"]
    (tmp_path / "csv_files/payer_only/exclusions/1_export.csv").unlink()
    store.load(files_df, skip_resends=True)
    assert sorted(row.mrn for row in store.records("exclusions").collect()) == [
        "1",
        "2",
    ]


def test_conformed_rosters_are_partitioned_by_facility_with_all_work_columns(
    spark, awkward_dir, tmp_path
):
    conform_rosters(spark, awkward_dir, output_dir=str(tmp_path))
    (part,) = StoredTable(spark, f"{tmp_path}/conformed_rosters").parts()
    partition_df = spark.read.parquet(f"{part.path}/facility=named_site")
    assert partition_df.count() == 150
    assert set(WORK_COLUMNS) <= set(partition_df.columns)
