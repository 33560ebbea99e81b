"""Incremental upserts of monthly exports into a persistent enrollment table."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, last_day, lit, when

from careroster.functions.dates import month_start
from careroster.functions.logic import is_true
from careroster.operators.flags import fails_any_gate
from careroster.operators.frames import earliest_per_key
from careroster.profiles import PAYER_ONLY, Profile
from careroster.sources.storage import KeyedTable, StoredTable
from careroster.sources.tables import (
    Source,
    Tables,
    filter_valid_mrns,
    filter_by_facilities,
    open_tables,
    roster,
)
from careroster.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

_EXPORT_COLUMNS = ("mrn", "row_id", "primary_insurance", "secondary_insurance")


class MonthlyLoad(NamedTuple):
    """A month's load statistics at merge time, used as the label of that merge."""

    month: str
    rows: int
    last_row_id: int
    exclusions: int

    @classmethod
    def from_label(cls, label: str) -> MonthlyLoad:
        month, *counts = label.split(".")
        return cls(month, *map(int, counts))

    @property
    def label(self) -> str:
        return ".".join(map(str, self))


def upsert_enrollments(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profile: Profile = PAYER_ONLY,
    through: date = date.max,
) -> DataFrame:
    """Screen each monthly export by insurance and upsert it into a persistent enrollment table.

    Months are merged oldest first, up to and including the month of `through`. Runs are idempotent,
    and an interrupted run resumes at the first pending month. The latest merged month may still be
    loading, so it is merged again if it has new rows or exclusions. Any other change to merged
    data raises an error, because merging it would restore stale values.
    """
    folder = resolve_output_folder(spark, "upsert_enrollments", output_dir)
    table = KeyedTable(spark, f"{folder}/enrollment_history/{profile.name}", ["mrn"])
    tables = open_tables(spark, source)

    merged = {load.month: load for load in map(MonthlyLoad.from_label, table.labels())}
    loads = [
        load
        for load in get_monthly_loads(tables, profile)
        if load.month <= str(through)
    ]
    loads = [load for load in loads if _needs_merging(load, merged)]

    month = col("month").cast("string")
    exports = monthly_exports(tables, profile).where(
        month.isin([load.month for load in loads])
    )
    staging = StoredTable(spark, resolve_output_folder(spark, "monthly_exports"))
    exports = staging.write(exports, "open", partition_by=["month"])

    for load in loads:
        previous_load = max(
            (m for m in merged.values() if m.month < load.month), default=None
        )
        existing = table.read(through=previous_load.label) if previous_load else None
        changes = compute_enrollment_changes(
            exports.where(month == load.month), existing
        )
        if load.month not in merged:
            changes = changes.where(~col("unlisted"))
        table.upsert(changes, load.label, remove_if="unlisted")
        merged[load.month] = load
        logger.info("Merged the export of %s", load.month)
    return (
        table.read()
        if merged
        else compute_enrollment_changes(exports, None).drop("unlisted")
    )


def get_monthly_loads(tables: Tables, profile: Profile) -> list[MonthlyLoad]:
    """Return current load statistics for each month that has roster rows, oldest first."""
    month = month_start("loaded_at").cast("string")
    roster_stats = (
        roster(tables, profile)
        .groupBy(month)
        .agg(F.count("*"), F.max("row_id"))
        .dropna()
    )
    exclusion_counts = (
        filter_by_facilities(tables["exclusions"], [profile])
        .groupBy(month)
        .count()
        .dropna()
    )
    exclusion_counts = exclusion_counts.collect()
    return [
        MonthlyLoad(
            *row,
            exclusions=sum(
                count for since, count in exclusion_counts if since <= row[0]
            ),
        )
        for row in sorted(roster_stats.collect())
    ]


def _needs_merging(load: MonthlyLoad, merged: dict[str, MonthlyLoad]) -> bool:
    previous = merged.get(load.month)
    latest_month = max(merged, default=load.month)
    if load.month < latest_month:
        if previous and (previous.rows, previous.last_row_id) == (
            load.rows,
            load.last_row_id,
        ):
            return False
        subject = "A change to the export" if previous else "The export"
        raise ValueError(
            f"{subject} of {load.month} comes after that of {latest_month} was merged"
        )
    if previous and load.rows < previous.rows:
        raise ValueError(
            f"The export of {load.month} has lost rows since it was merged"
        )
    return load != previous


def monthly_exports(tables: Tables, profile: Profile) -> DataFrame:
    """Return each patient's first row per load `month`, with `passes` as of that month."""
    roster_df = filter_valid_mrns(roster(tables, profile)).select(
        *_EXPORT_COLUMNS,
        month_start("loaded_at").alias("month"),
        fails_any_gate(profile).alias("fails"),
    )
    excluded_since = (
        filter_by_facilities(tables["exclusions"], [profile])
        .groupBy("mrn")
        .agg(month_start(F.min("loaded_at")).alias("excluded_since"))
    )
    is_excluded = is_true(col("excluded_since") <= col("month"))
    return (
        earliest_per_key(roster_df, ["mrn", "month"])
        .join(excluded_since, "mrn", "left")
        .select(
            *_EXPORT_COLUMNS, (~col("fails") & ~is_excluded).alias("passes"), "month"
        )
    )


def compute_enrollment_changes(
    export: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Compute the record to upsert for each patient in a monthly export.

    New patients who pass screening are enrolled as of month end; other new patients are marked
    `unlisted`. Existing patients keep their enrollment date, have `updates` incremented, and
    become `active` or `lapsed`.
    """
    if existing is None:
        null_columns = {
            "enrollment_date": lit(None),
            "updates": lit(None).cast("bigint"),
        }
        enriched = export.withColumns(null_columns)
    else:
        enriched = export.join(
            existing.select("mrn", "enrollment_date", "updates"), "mrn", "left"
        )
    return enriched.select(
        *_EXPORT_COLUMNS,
        coalesce("enrollment_date", last_day("month")).alias("enrollment_date"),
        when(col("passes"), "active").otherwise("lapsed").alias("status"),
        coalesce(col("updates") + 1, lit(0)).alias("updates"),
        (~col("passes") & isnull("updates")).alias("unlisted"),
    )
