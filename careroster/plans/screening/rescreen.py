"""Rescreening after incremental loads, and reports on the resulting changes."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from careroster.layouts import PATIENT
from careroster.operators.schema import (
    add_work_columns,
    conform_headers,
    ensure_columns,
)
from careroster.plans.screening.inputs import check_inputs
from careroster.plans.screening.processed import ProcessedRoster
from careroster.plans.screening.verdicts import get_enrolled_patients
from careroster.profiles import OFFICE_VISIT, PROFILES, Profile, RunSettings
from careroster.sources.tables import Source, Tables, open_tables
from careroster.workspace import resolve_output_folder

_CARE_PLAN_COLUMNS = ("ccm_qualified", "rpm_qualified", "rpm_device")


def rescreen_after_reset(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profile: Profile = OFFICE_VISIT,
    cutoff: date = date(2023, 7, 1),
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Report eligibility changes caused by rows loaded on or after a cutoff date.

    The first run uses only the roster, diagnosis and exclusion rows loaded before the cutoff. Its
    stored flags are cleared, the newer rows are appended, and the roster is screened again. Each
    row's `change` is `new`, `gained`, `lost` or `same`.
    """
    tables = open_tables(spark, source)
    store = ProcessedRoster(
        spark, resolve_output_folder(spark, "rescreen", output_dir), profile
    )
    has_device_rules = "device_rules" in tables
    check_inputs(tables, [profile], devices=has_device_rules)

    prior_tables = filter_loaded_before(tables, [profile], cutoff)
    first_run = store.screen_and_store(
        prior_tables[profile.roster_table],
        prior_tables,
        settings,
        devices=has_device_rules,
    )

    new_rows = tables[profile.roster_table].where(col("loaded_at") >= lit(cutoff))
    store.clear_flags()
    full_roster = append_rows(store.as_stored(), new_rows, profile)
    second_run = store.screen_and_store(
        full_roster, tables, settings, devices=has_device_rules
    )
    return compute_eligibility_changes(first_run, second_run)


def enrollment_delta(
    spark: SparkSession,
    source: Source,
    *,
    profiles: Sequence[Profile] = PROFILES,
    cutoff: date = date(2023, 12, 1),
) -> DataFrame:
    """Return the care team actions resulting from rows loaded on or after a cutoff date.

    The `action` is `enroll`, `withdraw` or `change` (different programs or device). Each row
    includes the patient's programs and device both before the cutoff and currently.
    """
    tables = open_tables(spark, source)

    def get_care_plans(inputs: Tables, alias: str) -> DataFrame:
        patients = ensure_columns(
            get_enrolled_patients(inputs, profiles, devices=True), _CARE_PLAN_COLUMNS
        )
        return patients.select(*PATIENT, struct(*_CARE_PLAN_COLUMNS).alias(alias))

    before, after = col("before"), col("now")
    action = (
        when(before.isNull(), "enroll")
        .when(after.isNull(), "withdraw")
        .otherwise("change")
    )
    return (
        get_care_plans(filter_loaded_before(tables, profiles, cutoff), "before")
        .join(get_care_plans(tables, "now"), PATIENT, "full")
        .where(~before.eqNullSafe(after))
        .select(
            *PATIENT,
            action.alias("action"),
            *(
                before[column].alias(f"earlier_{column}")
                for column in _CARE_PLAN_COLUMNS
            ),
            "now.*",
        )
    )


def filter_loaded_before(
    tables: Tables, profiles: Sequence[Profile], cutoff: date
) -> Tables:
    """Return the input tables as of the start of the cutoff date.

    Manually maintained reference tables have no history and are not filtered.
    """
    incremental_tables = [
        *(profile.roster_table for profile in profiles),
        "exclusions",
        "patient_diagnoses",
    ]
    before_cutoff = col("loaded_at") < lit(cutoff)
    return ChainMap(
        {
            name: tables[name].where(before_cutoff)
            for name in incremental_tables
            if name in tables
        },
        tables,
    )


def append_rows(
    processed: DataFrame, new_rows: DataFrame, profile: Profile
) -> DataFrame:
    """Append new export rows to a processed roster, conforming both to the standard schema."""
    existing_df, new_df = (
        add_work_columns(conform_headers(df, profile.renames))
        for df in (processed, new_rows)
    )
    return existing_df.unionByName(new_df, allowMissingColumns=True)


def compute_eligibility_changes(
    first_run: DataFrame, second_run: DataFrame
) -> DataFrame:
    """Compare each row's flag between two runs over an append-only roster."""
    before = col("first_delete")
    after = col("delete")
    change = (
        when(before.isNull(), "new")
        .when(before == after, "same")
        .when(before, "gained")
        .otherwise("lost")
    )
    previous_flags = first_run.select("row_id", col("delete").alias("first_delete"))
    joined = second_run.join(previous_flags, "row_id", "left")
    return joined.select("row_id", "mrn", before, after, change.alias("change"))
