"""Lossless reading of CSV extracts, and reading and writing of roster snapshots."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from careroster.functions import csv
from careroster.operators.frames import broadcast_if_few_rows
from careroster.operators.ordering import number_rows, exclusive_running_sum
from careroster.sources.storage import StoredTable
from careroster.workspace import checkpoint_frame, resolve_output_folder

SNAPSHOT_FORMATS = ("parquet", "csv")

# RFC 4180: quotes are escaped by doubling, with no other escape character and no trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class HeaderError(ValueError):
    """Raised when an extract's header is missing, inconsistent or not the expected one."""


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Unquoted empty fields are always null. A random nullValue preserves "" as an empty string.
    return spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, enforceSchema=False, mode="FAILFAST"
    )


def read_extract(
    spark: SparkSession,
    path: str,
    headers: Sequence[str] | None = None,
    position: str = "row_id",
) -> DataFrame:
    """Load a CSV file, or a folder of files with the same header, as string columns.

    Even a single file with quoted line breaks is split across tasks. The input is eagerly read
    and parsed once, into Parquet in the shared folder. Malformed quoting, or a record whose field
    count differs from the header's, raises an error.

    Args:
        headers: The expected header. A mismatch in names, case or order raises `HeaderError`.
        position: Name of the leading 1-based row number column, ordered by file name, then line.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )
    records = _merge_multiline_records(
        _assign_global_line_numbers(checkpoint_frame(lines))
    )
    records = records.withColumn("text", regexp_replace("text", r"\r\z", "")).where(
        "text != ''"
    )

    header_df = records.groupBy("file").agg(
        F.min(struct("line", "text")).alias("first")
    )
    header_df = header_df.select(
        "first.line", csv.fields(col("first.text")).alias("names")
    )
    header_df = checkpoint_frame(header_df)
    actual_headers = [
        names for (names,) in header_df.select("names").distinct().limit(2).collect()
    ]
    if len(actual_headers) != 1 or (
        headers is not None and actual_headers[0] != list(headers)
    ):
        raise HeaderError(
            f"{path} has the headers {actual_headers}, not {headers or 'just one'}"
        )

    records = records.join(
        broadcast_if_few_rows(header_df, header_df.count()), "line", "left_anti"
    )
    parsed = StoredTable(spark, resolve_output_folder(spark, "extract")).write(
        _parse_records(records, len(actual_headers[0])), "parsed"
    )
    numbered = number_rows(parsed, [], ["line"], "position")
    return numbered.select("position", *parsed.columns[1:]).toDF(
        position, *_column_names(actual_headers[0])
    )


def _assign_global_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert IDs that are consecutive per input split into globally consecutive line numbers."""
    split_keys = ["file", "split"]
    sizes = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.min("line").alias("first")
    )
    offset = (exclusive_running_sum("lines", [], split_keys) - col("first")).alias(
        "shift"
    )
    offsets = checkpoint_frame(sizes.select(*split_keys, offset))
    with_offsets = lines.join(
        broadcast_if_few_rows(offsets, offsets.count()), split_keys
    )
    return with_offsets.select(
        "file", (col("line") + col("shift")).alias("line"), "text"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row. Only the lines of those records are regrouped.

    A line has an odd number of quotes only if it is the first or last line of such a record.
    """
    quote_count = octet_length("text") - octet_length(replace("text", lit('"')))
    boundaries = checkpoint_frame(
        lines.where(quote_count % 2 == 1).select("file", "line")
    )
    if boundaries.isEmpty():
        return lines
    spans = (
        number_rows(boundaries, ["file"], ["line"], "end")
        .groupBy("file", ceil(col("end") / 2))
        .agg(F.min("line").alias("first"), F.max("line").alias("last"))
    )
    line = explode(sequence("first", "last")).alias("line")
    span_lines = checkpoint_frame(spans.select("first", line))
    span_lines = broadcast_if_few_rows(span_lines, span_lines.count())
    sorted_lines = sort_array(collect_list(struct("line", "text")))
    merged = lines.join(span_lines, "line").groupBy("file", "first")
    merged = merged.agg(array_join(sorted_lines["text"], "\n")).toDF(
        "file", "line", "text"
    )
    return lines.join(span_lines, "line", "left_anti").unionByName(merged)


def _parse_records(records: DataFrame, width: int) -> DataFrame:
    """Validate and parse each record into its `line` number and one column per field."""
    parsed = records.withColumn("fields", explode(array(csv.fields(col("text")))))
    is_valid = csv.is_valid_csv(col("text")) & (size("fields") == width)
    error_msg = concat(
        "file", lit(f" has a record with bad quoting or without {width} fields")
    )
    line = when(is_valid, col("line")).otherwise(raise_error(error_msg)).alias("line")
    return parsed.select(
        line, *(get("fields", i).alias(f"field{i}") for i in range(width))
    )


def _column_names(header: Sequence[str | None]) -> list[str]:
    """Return the header's column names, appending the index to missing or duplicate ones."""
    name_counts = Counter((name or "").lower() for name in header)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header)
    ]


def write_snapshot(roster: DataFrame, path: str, file_format: str) -> None:
    """Write a roster to a new folder. If the folder exists, fail without modifying it."""
    if _is_csv(file_format):
        roster.write.options(**_CSV_OPTIONS).csv(path, lineSep="\n")
    else:
        roster.write.parquet(path)


def read_snapshot(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a snapshot written by `write_snapshot`, using the given schema."""
    if _is_csv(file_format):
        return _csv_reader(spark).schema(schema).csv(path, multiLine=True, lineSep="\n")
    return spark.read.schema(schema).parquet(path)


def _is_csv(file_format: str) -> bool:
    if file_format not in SNAPSHOT_FORMATS:
        raise ValueError(
            f"A snapshot is one of {SNAPSHOT_FORMATS}, not {file_format!r}"
        )
    return file_format == "csv"
