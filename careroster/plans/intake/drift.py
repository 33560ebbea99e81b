"""Handle schema drift in roster files: renamed, reordered, missing, extra or duplicate columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    transform,
    when,
)

from careroster.functions.logic import is_true
from careroster.functions.text import empty_to_null, or_empty
from careroster.layouts import STANDARD_COLUMNS
from careroster.operators import deliveries
from careroster.profiles import PROFILES, Profile
from careroster.sources.storage import StoredTable
from careroster.sources.tables import Source, open_tables
from careroster.workspace import cached, resolve_output_folder


def conform_file_headers(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Return the conformed column name for each header field of each readable roster file.

    A field is renamed only if it matches an expected header (case-sensitive), is the first
    occurrence of that header, and the file does not already contain the standard name.
    """

    def conform_field(field: Column, index: Column) -> Column:
        standard_name = get("standard_names", _array_index(field, "expected_header"))
        is_first = _array_index(field, "header") == index
        is_renamed = (
            standard_name.isNotNull()
            & is_first
            & _array_index(standard_name, "header").isNull()
        )
        return struct(
            (index + 1).alias("position"),
            or_empty(field).alias("header"),
            when(is_renamed, standard_name)
            .otherwise(or_empty(field))
            .alias("column_name"),
            is_renamed.alias("renamed"),
        )

    files = _inspect_roster_files(spark, source, profiles)
    return files.select(
        "file_id", "facility", inline(transform("header", conform_field))
    )


def import_drifted_rosters(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Load every readable roster file, resolving columns by name to tolerate schema drift.

    Each standard column maps to the first field with its name, falling back to the first with the
    facility's expected header. Unmapped fields go to `other_fields` as `header=value|header=value`.
    Each run writes a new version of `<output>/drifted_rosters`.
    """

    def resolve_field_index(name: Column, column_index: Column) -> Column:
        expected_header = get("expected_header", get("slots", column_index))
        return coalesce(
            _array_index(name, "header"), _array_index(expected_header, "header")
        )

    def format_unmapped_field(header: Column, index: Column) -> Column:
        pair = concat(or_empty(header), lit("="), or_empty(get("fields", index)))
        return when(~is_true(array_contains("slots", index)), pair)

    folder = f"{resolve_output_folder(spark, 'import_drifted_rosters', output_dir)}/drifted_rosters"
    files = _inspect_roster_files(spark, source, profiles)
    files = files.withColumn(
        "slots", transform(lit(list(STANDARD_COLUMNS)), resolve_field_index)
    )
    other_fields = empty_to_null(
        array_join(transform("header", format_unmapped_field), "|")
    ).alias("other_fields")
    with cached(deliveries.split_lines(files, isnotnull("header"))) as lines:
        StoredTable(spark, f"{folder}/quarantine").write(
            deliveries.get_quarantined_lines(lines), "import"
        )
        records = deliveries.good_records(
            lines, "roster", STANDARD_COLUMNS, other_fields
        )
        return StoredTable(spark, f"{folder}/roster").write(records, "import")


def _inspect_roster_files(
    spark: SparkSession, source: Source, profiles: Sequence[Profile]
) -> DataFrame:
    files = open_tables(spark, source)["csv_files"].where(col("kind") == "roster")
    return deliveries.inspect_files(files, profiles)


def _array_index(value: Column, array_column: str) -> Column:
    """Return the zero-based index of a value's first occurrence in an array, or null if absent."""
    return nullif(array_position(array_column, value), lit(0)).cast("int") - 1
