"""Validate delivered CSV files and parse them into records of string fields.

Each file is processed by the task that reads it. Only resend detection requires a shuffle, and it
shuffles digests rather than file contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    when,
)

from careroster.functions import csv
from careroster.layouts import DIAGNOSES_LAYOUT, EXCLUSIONS_LAYOUT, table_column
from careroster.operators.flags import marker
from careroster.operators.frames import inline_table, union_all
from careroster.operators.schema import ensure_columns
from careroster.operators.skew import enrich_by_key
from careroster.profiles import PROFILES, Profile, roster_columns
from careroster.workspace import checkpoint_frame

FILE_KINDS = ("roster", "diagnoses", "exclusions")
FILE_KEY = ("file_id", "facility", "kind", "file_name")
RECORD_KEY = ("file_id", "record_no", "facility")

_LOOKUP_LAYOUTS = {"diagnoses": DIAGNOSES_LAYOUT, "exclusions": EXCLUSIONS_LAYOUT}


def table_columns(kind: str, profiles: Sequence[Profile] = PROFILES) -> list[str]:
    """Return the string columns of the target table for a file kind."""
    return (
        roster_columns(profiles)
        if kind == "roster"
        else list(_LOOKUP_LAYOUTS[kind].values())
    )


def inspect_files(
    files: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Add each file's validation `status`, parsed `header` and expected layout.

    The status is the first match among the file's `fault`, `empty`, `bad_encoding` (not UTF-8),
    `bad_quoting`, `bad_header` (names, case or order differ, or no layout is configured) and `ok`.
    `header` is set only for the last two. `standard_names` aligns by index with `expected_header`,
    and `slots` holds the expected field index for each of the kind's `table_columns`.
    """
    text = col("text")
    file_error = (
        when(isnotnull("fault"), col("fault"))
        .when(csv.has_no_records(text), "empty")
        .when(~is_valid_utf8(text), "bad_encoding")
        .when(~csv.is_valid_csv(text), "bad_quoting")
    )
    header = when(isnull("status"), csv.fields(csv.first_record(text)))
    header_status = when(col("header") == col("expected_header"), "ok").otherwise(
        "bad_header"
    )
    layout_owner = when(col("kind") == "roster", col("facility")).otherwise("")
    # Safe to broadcast: one row per configured layout, regardless of data volume.
    expected_headers = _expected_headers(files.sparkSession, profiles)
    return (
        ensure_columns(files, ["fault"])
        .withColumns({"_owner": layout_owner, "text": csv.strip_bom(col("content"))})
        .join(broadcast(expected_headers), ["kind", "_owner"], "left")
        .withColumn("status", _evaluate_once(file_error))
        .withColumn("header", _evaluate_once(header))
        .withColumn("status", coalesce("status", header_status))
        .drop("_owner", "fault")
    )


def split_lines(inspected: DataFrame, should_load: Column) -> DataFrame:
    """Return one row per file (`record_no` 0) plus one row per record of each file to load.

    `fields` holds a record's parsed values. `reason` is the quarantine reason: the file's status or
    `bad_field_count`. `content` retains the raw text for quarantined lines only.
    """
    whole_file = array("content")
    lines = posexplode(
        when(should_load, csv.records(col("text"))).otherwise(whole_file)
    )
    is_record = col("record_no") > 0
    reason = when(~should_load, nullif("status", lit("ok"))).when(
        is_record & (size("fields") != size("header")), "bad_field_count"
    )
    return (
        inspected.select("*", lines.alias("record_no", "_line"))
        .withColumn("record_no", col("record_no").cast("bigint"))
        .withColumn("fields", _evaluate_once(when(is_record, csv.fields(col("_line")))))
        .withColumn("reason", reason)
        .withColumn("content", when(isnotnull("reason"), col("_line")))
        .drop("_line", "text", "expected_header", "standard_names")
    )


def split_valid_files(
    files: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Apply `split_lines`, loading only files whose header exactly matches the expected one."""
    return split_lines(inspect_files(files, profiles), col("status") == "ok").drop(
        "header"
    )


def good_records(
    lines: DataFrame, kind: str, columns: Sequence[str], *extra: Column
) -> DataFrame:
    """Select the valid records of one kind, mapping fields to named columns using `slots`."""
    exprs = (
        f"get(fields, slots[{index}]) AS `{name}`" for index, name in enumerate(columns)
    )
    valid = lines.where(
        (col("kind") == kind) & (col("record_no") > 0) & isnull("reason")
    )
    return valid.select(*RECORD_KEY, *map(F.expr, exprs), *extra)


def parse_valid_records(
    files: DataFrame, kind: str, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Parse the valid files of one kind and return their valid records."""
    lines = split_valid_files(files.where(col("kind") == kind), profiles)
    return good_records(lines, kind, table_columns(kind, profiles))


def get_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return quarantined files and records with their reason and raw text."""
    quarantined = lines.where(isnotnull("reason"))
    return quarantined.select(*RECORD_KEY, "kind", "file_name", "reason", "content")


def build_receipts(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per file with its status, `passthrough_cols` and record counts."""
    is_record = col("record_no") > 0
    return lines.groupBy(*FILE_KEY, "status", *passthrough_cols).agg(
        count_if(is_record & isnull("reason")).alias("good_records"),
        count_if(is_record & isnotnull("reason")).alias("bad_records"),
    )


def validate_file_numbers(
    files: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add `fault` to file metadata: `no_number`, `repeated_number` or null.

    Only the first file received with a `file_id` is valid. Files in `history` take precedence.
    """
    is_missing = isnull("file_id")
    # Null IDs are not duplicates of each other. Partition them by file name to avoid skew.
    id_window = Window.partitionBy("file_id", when(is_missing, col("file_name")))
    arrival_window = id_window.orderBy("received_at", *FILE_KEY)
    is_duplicate = row_number().over(arrival_window) > 1
    if history is not None:
        files = files.join(marker(history, ["file_id"], "_taken"), "file_id", "left")
        is_duplicate |= col("_taken")
    fault = when(is_missing, "no_number").when(is_duplicate, "repeated_number")
    return files.withColumn("fault", fault).drop("_taken")


def with_digest(files: DataFrame) -> DataFrame:
    """Add `digest`, the SHA-256 hash used to compare file contents.

    It is null for null content, and for a file with a `fault`, which may be corrected and resent.
    """
    digest = when(isnull("fault"), sha2("content", 256))
    return ensure_columns(files, ["fault"]).withColumn("digest", digest)


def mark_resends(digests: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Add `resend_of`, the ID of the first file with the same facility, kind and digest.

    It is null for the original. Files in `history`, seen by previous runs, take precedence.
    """
    keys = ["facility", "kind", "digest"]
    files = checkpoint_frame(digests).withColumn("is_new", lit(True))
    if history is not None:
        files = union_all(
            [files, history.select("file_id", *keys, lit(False).alias("is_new"))]
        )

    first_file_agg = {"first": F.min(struct("is_new", "file_id"))}
    original_id = col("first.file_id")
    resend_of = when(isnotnull("digest") & (original_id != col("file_id")), original_id)
    enriched = enrich_by_key(files, keys, ["file_id"], aggregates=first_file_agg)
    return enriched.where("is_new").select(
        *digests.columns, resend_of.alias("resend_of")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it in later filters."""
    return explode(array(expr))


def _expected_headers(spark: SparkSession, profiles: Sequence[Profile]) -> DataFrame:
    """Build a table with one row per profile's roster layout and one per lookup file kind."""
    layouts = [("roster", profile.name, profile.layout) for profile in profiles]
    layouts += [(kind, "", layout) for kind, layout in _LOOKUP_LAYOUTS.items()]
    rows = []
    for kind, owner, layout in layouts:
        positions = {
            name or table_column(header): i
            for i, (header, name) in enumerate(layout.items())
        }
        rows.append(
            {
                "kind": kind,
                "_owner": owner,
                "expected_header": list(layout),
                "standard_names": list(layout.values()),
                "slots": [
                    positions.get(column) for column in table_columns(kind, profiles)
                ],
            }
        )
    schema = (
        "kind string, _owner string, expected_header array<string>, "
        "standard_names array<string>, slots array<int>"
    )
    return inline_table(spark, rows, schema)
