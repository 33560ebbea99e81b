"""End-to-end pipeline from a facility's delivered CSV files to its enrollment list."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from careroster.operators.deliveries import FILE_KINDS
from careroster.operators.flags import filter_eligible
from careroster.operators.frames import select_columns, union_all
from careroster.operators.schema import FLAG_COLUMN, WORK_COLUMNS
from careroster.plans.intake.store import IntakeStore
from careroster.plans.screening.inputs import check_inputs, get_required_inputs
from careroster.plans.screening.screen import screen
from careroster.plans.screening.verdicts import get_enrollable_matches
from careroster.profiles import OFFICE_VISIT, Profile, RunSettings
from careroster.sources.storage import StoredTable
from careroster.sources.tables import (
    Source,
    Tables,
    filter_by_facilities,
    open_tables,
    open_concurrently,
)
from careroster.workspace import resolve_output_folder, run_concurrently

_FILE_KIND_BY_TABLE = {"patient_diagnoses": "diagnoses", "exclusions": "exclusions"}


def screen_delivered_files(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profile: Profile = OFFICE_VISIT,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Ingest a facility's CSV files, screen the delivered roster and write its enrollment list.

    Files with an unexpected header and records with the wrong field count are quarantined.
    Delivered diagnoses and exclusions are unioned with the source tables. Each patient's first
    record, ordered by file and record number, determines eligibility. All output is written to
    `<output>/delivered/<facility>`.
    """
    folder = f"{resolve_output_folder(spark, 'delivered', output_dir)}/delivered/{profile.name}"
    source_tables = open_tables(spark, source)
    open_concurrently(
        source_tables,
        {"csv_files", *get_required_inputs(profile)} - {profile.roster_table},
    )
    store = IntakeStore(spark, folder, [profile])
    store.load(filter_by_facilities(source_tables["csv_files"], [profile]))

    tables = _with_deliveries(source_tables, store, profile)
    check_inputs(tables, [profile])
    matches = (
        get_enrollable_matches(tables, [profile]) if profile.diagnosis_table else None
    )
    roster = tables[profile.roster_table]
    enrolled = filter_eligible(
        screen(roster, tables, profile, settings, matches=matches)
    )

    lineage_columns = {name: col("row_id")[name] for name in ("file_id", "record_no")}
    output_columns = [
        *lineage_columns,
        *profile.standard_names.values(),
        *_populated_work_columns(profile),
    ]
    output_df = select_columns(enrolled.withColumns(lineage_columns), output_columns)
    list_table = StoredTable(spark, f"{folder}/list")
    return list_table.write(output_df, str(settings.run_date))


def _with_deliveries(
    source_tables: Tables, store: IntakeStore, profile: Profile
) -> Tables:
    """Return the inputs with the delivered roster substituted and delivered lookups appended."""
    records = dict(
        zip(FILE_KINDS, run_concurrently(store.spark, store.records, FILE_KINDS))
    )
    roster = filter_by_facilities(records["roster"], [profile]).select(
        struct("file_id", "record_no").alias("row_id"), *profile.columns
    )
    overrides = {profile.roster_table: roster}
    for table, kind in _FILE_KIND_BY_TABLE.items():
        existing = [source_tables[table]] if table in source_tables else []
        overrides[table] = union_all([*existing, records[kind]])
    return ChainMap(overrides, source_tables)


def _populated_work_columns(profile: Profile) -> list[str]:
    has_provider = profile.fixed_provider or profile.directory_columns
    return [
        column
        for column in WORK_COLUMNS
        if column != FLAG_COLUMN
        and (has_provider or not column.startswith("provider_"))
    ]
