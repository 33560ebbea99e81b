"""Steps that apply table-level transformations to a roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careroster.operators import flags, schema
from careroster.operators.ordering import number_rows
from careroster.plans.screening.processed import ProcessedRoster
from careroster.plans.screening.screen import screen
from careroster.profiles import (
    NAMED_SITE,
    OFFICE_VISIT,
    PAYER_ONLY,
    WIDE_CODES,
    Profile,
    RunSettings,
)
from careroster.sources.tables import Source, open_tables, roster
from careroster.workspace import resolve_output_folder


def ingest_order(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Assign consecutive row numbers in load order, starting at 1."""
    roster_df = roster(open_tables(spark, source), profile).select("row_id", "mrn")
    return number_rows(roster_df, [], ["row_id"], "load_position")


def conform_headers(
    spark: SparkSession, source: Source, *, profile: Profile = PAYER_ONLY
) -> DataFrame:
    """Return a roster with standardized column names."""
    return roster(open_tables(spark, source), profile).drop("loaded_at")


def add_work_columns(
    spark: SparkSession, source: Source, *, profile: Profile = PAYER_ONLY
) -> DataFrame:
    """Return a conformed roster with the empty columns that screening populates."""
    return schema.add_work_columns(conform_headers(spark, source, profile=profile))


def flagged_roster(
    spark: SparkSession, source: Source, *, profile: Profile = WIDE_CODES
) -> DataFrame:
    """Screen a roster without writing output and return every row with its flag."""
    tables = open_tables(spark, source)
    return screen(tables[profile.roster_table], tables, profile).drop("loaded_at")


def eligible_roster(
    spark: SparkSession, source: Source, *, profile: Profile = OFFICE_VISIT
) -> DataFrame:
    """Screen a roster without writing output and return the rows eligible for enrollment."""
    return flags.filter_eligible(flagged_roster(spark, source, profile=profile))


def roster_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profile: Profile = PAYER_ONLY,
) -> DataFrame:
    """Write a processed roster and read it back, without delivering an enrollment list."""
    return (
        _store_processed_roster(spark, source, output_dir, profile)
        .read()
        .drop("loaded_at")
    )


def reset_flags(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profile: Profile = NAMED_SITE,
) -> DataFrame:
    """Write a processed roster and clear its flags, preserving all other screening results."""
    store = _store_processed_roster(spark, source, output_dir, profile)
    store.clear_flags()
    return store.read().drop("loaded_at")


def _store_processed_roster(
    spark: SparkSession, source: Source, output_dir: str | None, profile: Profile
) -> ProcessedRoster:
    tables = open_tables(spark, source)
    store = ProcessedRoster(
        spark, resolve_output_folder(spark, "processed", output_dir), profile
    )
    store.screen_and_store(tables[profile.roster_table], tables, RunSettings())
    return store
