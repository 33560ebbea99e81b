"""Conform exports to the standard schema and check value lengths against column widths."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, length, lit, struct

FLAG_COLUMN = "delete"

# Columns that screening adds to a roster, in output order.
WORK_COLUMNS = (
    FLAG_COLUMN,
    "provider_full_name",
    "provider_email",
    "provider_signature",
    "enrollment_date",
    "combined_diagnoses",
    "ccm_filtered_diagnoses",
    "ccm_qualified",
    "rpm_filtered_diagnoses",
    "rpm_qualified",
    "rpm_monitoring_reason",
    "rpm_device",
    "rpm_data_point",
)


def conform_headers(roster: DataFrame, renames: Iterable[tuple[str, str]]) -> DataFrame:
    """Rename each column that exactly matches an old name, unless the new name already exists.

    Other columns pass through unchanged. The operation is idempotent.
    """
    names = list(roster.columns)
    for old, new in renames:
        if old in names and new not in names:
            names[names.index(old)] = new
    return roster.toDF(*names)


def ensure_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Append any missing named columns as null strings. Existing columns are unchanged."""
    missing = [name for name in names if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing, lit(None).cast("string")))


def add_work_columns(roster: DataFrame) -> DataFrame:
    """Append the missing work columns: the flag as false, the others as null."""
    if FLAG_COLUMN not in roster.columns:
        roster = roster.withColumn(FLAG_COLUMN, lit(False))
    return ensure_columns(roster, WORK_COLUMNS)


def audit_lengths(
    df: DataFrame,
    keys: Sequence[str],
    widths: Mapping[str, Column | int],
    length_of: Callable[[str], Column] = length,
) -> DataFrame:
    """Return one row per value whose length in code points exceeds its column's width."""
    length_structs = [
        struct(
            lit(column).alias("column_name"),
            length_of(column).cast("bigint").alias("value_length"),
            lit(width).alias("width"),
        )
        for column, width in widths.items()
    ]
    lengths = df.select(*keys, inline(array(*length_structs)))
    return lengths.where(col("value_length") > col("width"))
