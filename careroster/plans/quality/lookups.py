"""Data quality checks for manually maintained lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    struct,
    trim,
    when,
)

from careroster.functions.text import is_blank, or_empty
from careroster.operators.contacts import with_provider_full_name
from careroster.operators.frames import broadcast_if_small, earliest_per_key, union_all
from careroster.operators.similarity import similar_texts
from careroster.profiles import PROFILES, Profile
from careroster.sources.tables import Source, open_tables, rosters
from careroster.workspace import checkpoint_frame

# Each lookup table's key column, and the value columns that must agree across rows with that key.
_LOOKUP_SPECS = {
    "ccm_codes": ("diagnoses", ()),
    "rpm_codes": ("diagnoses", ()),
    "device_rules": ("diagnoses", ("devices", "data_point")),
    "providers": ("provider_name", ("email", "signature")),
}


def validate_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Find unmatchable, duplicate and conflicting lookup entries.

    The reported problems are `blank`, `unmatchable` (a code with a space or comma), `repeated`,
    `conflicting`, `not_rpm` (a device rule for a non-RPM code) and `no_rule` (an RPM code without
    a device rule).
    """
    tables = open_tables(spark, source)
    rows = union_all(
        tables[name].select(
            lit(name).alias("table_name"),
            lit("all").alias("facility") if name == "ccm_codes" else "facility",
            or_empty(key_column).alias("entry"),
            array(*value_columns).cast("array<string>").alias("details"),
        )
        for name, (key_column, value_columns) in _LOOKUP_SPECS.items()
    )
    entries = rows.groupBy("table_name", "facility", "entry").agg(
        count("*").alias("row_count"),
        (F.min("details") != F.max("details")).alias("differs"),
    )
    entry_window = Window.partitionBy("facility", "entry")
    entries = entries.withColumn(
        "found_in", collect_set("table_name").over(entry_window)
    )

    table = col("table_name")
    checks = {
        "unmatchable": (table != "providers") & col("entry").rlike("[ ,]"),
        "repeated": col("row_count") > 1,
        "conflicting": col("differs"),
        "not_rpm": (table == "device_rules") & ~array_contains("found_in", "rpm_codes"),
        "no_rule": (table == "rpm_codes") & ~array_contains("found_in", "device_rules"),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    problem = explode(when(is_blank("entry"), lit(["blank"])).otherwise(violations))
    return entries.select(
        "table_name", "facility", "entry", problem.alias("problem"), "row_count"
    )


def unmatched_providers(
    spark: SparkSession,
    source: Source,
    *,
    profiles: Sequence[Profile] = PROFILES,
    max_distance: int = 3,
) -> DataFrame:
    """List provider names missing from the directory and suggest the closest match for each.

    Matching uses edit distance on trimmed, lowercased names. Ties go to the lowest `row_id`.
    """
    tables = open_tables(spark, source)
    directory = (
        tables["providers"].select("facility", "row_id", "provider_name").dropna()
    )
    directory_keys = directory.select(
        "facility", col("provider_name").alias("provider_full_name")
    )
    rows = with_provider_full_name(
        rosters(tables, [profile for profile in profiles if profile.directory_columns])
    )
    unmatched = checkpoint_frame(
        rows.dropna(subset="provider_full_name")
        .groupBy("facility", "provider_full_name")
        .agg(count("*").alias("row_count"))
        .join(broadcast_if_small(directory_keys), directory_keys.columns, "left_anti")
        .withColumn("text", lower(trim("provider_full_name")))
    )

    normalized_directory = directory.withColumn("text", lower(trim("provider_name")))
    candidates = earliest_per_key(normalized_directory, ["facility", "text"])
    unmatched_names = unmatched.select("facility", "text").distinct()
    best_matches = (
        similar_texts(
            unmatched_names,
            candidates.select("facility", "text"),
            ["facility"],
            max_distance,
        )
        .join(
            candidates.withColumnRenamed("text", "other_text"),
            ["facility", "other_text"],
        )
        .groupBy("facility", "text")
        .agg(F.min(struct("distance", "row_id", "provider_name")).alias("best"))
    )
    return unmatched.join(best_matches, ["facility", "text"], "left").select(
        "facility",
        "provider_full_name",
        "row_count",
        col("best.provider_name").alias("suggestion"),
        "best.distance",
    )
