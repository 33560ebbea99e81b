"""Tests for CSV extracts and snapshots. The edge-case values are synthetic."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from careroster.layouts import table_column
from careroster.plans.screening.facilities import screen_payer_only
from careroster.plans.screening.snapshots import snapshot_processed_roster
from careroster.profiles import PAYER_ONLY
from careroster.sources.extracts import (
    HeaderError,
    read_extract,
    read_snapshot,
    write_snapshot,
)
from careroster.sources.tables import InputFolder
from tests.support import (
    add_rows,
    to_multiset,
    to_csv_text,
    make_export_row,
    session_settings,
)

VALUES = st.none() | st.text(
    'a0 ,"\\\t\r\n#\0é😀\N{BYTE ORDER MARK}\N{LINE SEPARATOR}', max_size=6
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(VALUES, VALUES, st.booleans()), min_size=60, max_size=90)
)
@example(
    rows=[
        (value, value, True)
        for value in (
            None,
            "",
            " ",
            '"',
            '""',
            "\r",
            "\r\n",
            "\\N",
            "null",
            "007",
            "x" * 10**5,
        )
    ]
)
def test_csv_snapshot_round_trip_is_lossless(spark, tmp_path_factory, rows):
    roster = spark.createDataFrame(rows, "first string, second string, delete boolean")
    path = str(tmp_path_factory.mktemp("snapshot") / "csv")
    write_snapshot(roster.select("first", "delete", "second"), path, "csv")
    restored = read_snapshot(
        spark, path, "csv", roster.select("first", "delete", "second").schema
    )
    assert to_multiset(restored.select(roster.columns)) == to_multiset(rows)


def test_write_snapshot_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_snapshot(spark.range(1), str(tmp_path), "parquet")


def test_new_snapshot_preserves_previous_snapshot(spark, awkward_dir, tmp_path):
    def read_output_files():
        return {
            (path, path.read_bytes()) for path in tmp_path.rglob("*") if path.is_file()
        }

    snapshot_processed_roster(spark, awkward_dir, output_dir=str(tmp_path))
    first_run_files = read_output_files()
    snapshot_processed_roster(spark, awkward_dir, output_dir=str(tmp_path))
    assert first_run_files < read_output_files()


def test_read_extract_returns_strings_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    path = tmp_path / "export.csv"
    path.write_bytes(
        'MRN,Code\r\n007,\r\n 8 ,""\r\n\r\n"9","a,""b""\nc\\"\r\n'.encode("utf-8-sig")
    )
    extract = read_extract(spark, str(path), ["MRN", "Code"])
    assert extract.collect() == [
        (1, "007", None),
        (2, " 8 ", ""),
        (3, "9", 'a,"b"\nc\\'),
    ]
    with pytest.raises(HeaderError):
        read_extract(spark, str(path), ["mrn", "Code"])


def test_load_order_is_preserved_across_files_and_splits(spark, tmp_path):
    for file_name, mrns in {
        "b.csv": range(3001, 3500),
        "a.csv": range(1, 3001),
    }.items():
        (tmp_path / file_name).write_text("\n".join(["MRN", *map(str, mrns)]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        extract = read_extract(spark, str(tmp_path))
    assert len(extract.inputFiles()) > 5
    assert sorted(extract.collect()) == [(n, str(n)) for n in range(1, 3500)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_export_is_screened_from_multiple_splits(
    spark, tmp_path, line_end
):
    notes = [
        None,
        "",
        "plain",
        "two\nlines",
        '\r\n\n"a,b"\n""\n',
        "long\n" * 1500,
        "end\r",
    ]
    rows = [
        make_export_row(
            PAYER_ONLY, n, mrn=str(n % 150), secondary_insurance="A", city=notes[n % 7]
        )
        for n in range(1, 200)
    ]
    records = [
        [row.get(table_column(name)) for name in PAYER_ONLY.layout] for row in rows
    ]
    export_path = tmp_path / "roster_payer_only.csv"
    export_path.write_bytes(
        to_csv_text([PAYER_ONLY.layout, *records], line_end).encode()
    )
    for table in ("exclusions", "providers"):
        add_rows(tmp_path, table, [])

    tables = InputFolder(spark, tmp_path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert len(tables["roster_payer_only"].inputFiles()) > 5
    export_path.write_text("not read again")
    enrolled = screen_payer_only(spark, tables).select("row_id", "city")
    assert sorted(enrolled.collect()) == [(n, notes[n % 7]) for n in range(1, 151)]


@pytest.mark.parametrize(
    "records", ['1,"open\n2,b', '1,5" tall\n2,6" tall', "1", "1,2,3"]
)
def test_read_extract_raises_on_malformed_records(spark, tmp_path, records):
    (tmp_path / "export.csv").write_text(f"MRN,Note\n{records}\n")
    with pytest.raises(
        Exception, match="export.csv has a record with bad quoting or without 2"
    ):
        read_extract(spark, str(tmp_path))
