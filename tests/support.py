"""Test helpers for building input folders and comparing results."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from careroster.layouts import table_column
from careroster.profiles import PROFILES, Profile
from careroster.sources.storage import StoredTable
from careroster.sql_definitions import build_job_sql

LOADED_AT = datetime(2023, 3, 1, 2)

TABLE_COLUMNS = {
    **{
        profile.roster_table: [
            "row_id",
            "loaded_at",
            *map(table_column, profile.layout),
        ]
        for profile in PROFILES
    },
    "patient_diagnoses": ["mrn", "facility", "code", "noted_at", "loaded_at"],
    "exclusions": ["mrn", "facility", "loaded_at"],
    "ccm_codes": ["diagnoses"],
    "rpm_codes": ["diagnoses", "facility"],
    "device_rules": ["row_id", "facility", "diagnoses", "devices", "data_point"],
    "providers": ["row_id", "facility", "provider_name", "email", "signature"],
    "csv_files": ["file_id", "facility", "kind", "file_name", "received_at", "content"],
}


def _column_type(name: str) -> pa.DataType:
    if name.endswith("_id"):
        return pa.int64()
    return pa.timestamp("us") if name.endswith("_at") else pa.string()


def add_rows(folder: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append rows to a table as one Parquet file. Missing columns default to null."""
    schema = pa.schema([(name, _column_type(name)) for name in TABLE_COLUMNS[table]])
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path / "_arriving")
    (path / "_arriving").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables and return the folder path. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        add_rows(folder, table, tables.get(table, ()))
    return str(folder)


def make_export_row(
    profile: Profile, row_id: int, loaded_at: datetime = LOADED_AT, **values
) -> dict:
    """Build a roster row, mapping standard column names to the export's column names."""
    column_mapping = dict(zip(profile.columns, map(table_column, profile.layout)))
    return {"row_id": row_id, "loaded_at": loaded_at} | {
        column_mapping[k]: v for k, v in values.items()
    }


def to_csv_text(records: Iterable[Iterable[str | None]], line_end: str = "\n") -> str:
    """Serialize records as CSV, quoting non-null values and writing nulls as empty fields."""

    def format_field(value: str | None) -> str:
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    return "".join(",".join(map(format_field, record)) + line_end for record in records)


def write_delivery(
    folder: Path | str, facility: str, kind: str, file_id: int | str, content: bytes
) -> None:
    """Write one raw CSV file to an input folder."""
    path = Path(folder) / "csv_files" / facility / kind / f"{file_id}_export.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def list_committed_parts(folder: Path) -> set[Path]:
    """Return the directories in an output folder that have a `_SUCCESS` marker."""
    return {marker.parent for marker in folder.rglob("_SUCCESS")}


@contextmanager
def stopped_at(path_pattern: str, after_write: bool = False):
    """Inject a failure when a matching part is written and assert that the block raises it.

    The part is left uncommitted unless `after_write` is true.
    """
    write_part = StoredTable.write_part

    def write_and_fail(table, df, part, *args):
        result = write_part(table, df, part, *args)
        if not re.search(path_pattern, part.path):
            return result
        if not after_write:
            Path(part.path, "_SUCCESS").unlink()
        raise InterruptedError("stopped by the test")

    with patch.object(StoredTable, "write_part", write_and_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def query_duckdb(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB over the tables of an input folder."""
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        path = Path(folder) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection.sql(sql)


def fetch_view_rows(folder: str, view: str) -> list[dict]:
    """Run one of the library's SQL definitions and return its rows as dicts."""
    relation = query_duckdb(folder, build_job_sql(view))
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def assert_matches_sql(actual_df: DataFrame, job_name: str, folder: str) -> None:
    """Assert that a DataFrame's schema and rows match the job's SQL definition."""
    expected = query_duckdb(folder, build_job_sql(job_name))
    spark_types = [
        {"VARCHAR": "string", "INTEGER": "int"}.get(str(t), str(t).lower())
        for t in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, spark_types))
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected.fetchall())
    missing = list(expected_rows - actual_rows)
    unexpected = list(actual_rows - expected_rows)
    assert (missing[:3], unexpected[:3]) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as printed by `explain("formatted")`."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def find_plan_nodes(plan: str, node_type: str, substring: str = "") -> list[str]:
    """Return the descriptions of the plan's `node_type` operators that contain `substring`."""
    nodes = plan.split("\n\n")
    return [
        node
        for node in nodes
        if re.match(rf"\s*\(\d+\) {node_type}\b", node) and substring in node
    ]


@contextmanager
def recorded_plans(spark: SparkSession):
    """Capture the physical plan of every part write and checkpoint within the context."""
    plans, df_class = [], type(spark.range(0))
    write_part = StoredTable.write_part
    checkpoint = df_class.checkpoint

    def record_write(table, df, *args):
        plans.append(get_physical_plan(df))
        return write_part(table, df, *args)

    def record_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    with patch.object(StoredTable, "write_part", record_write):
        with patch.object(df_class, "checkpoint", record_checkpoint):
            yield plans


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Override Spark session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
