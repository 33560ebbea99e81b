"""Backfill of each patient's eligibility history from row load dates.

Rescreening every day would scan the tables hundreds of times. Instead, each table is aggregated
into daily increments per patient, and running aggregates over them give each day's eligibility.
This leaves at most one row per account per calendar day, regardless of its input row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from careroster.functions.codes import code_count
from careroster.functions.logic import any_of, is_true
from careroster.layouts import PATIENT
from careroster.operators.codes import with_row_codes
from careroster.operators.flags import fails_any_gate
from careroster.operators.frames import union_all
from careroster.operators.programs import (
    PROGRAMS,
    CodeLists,
    match_row_codes,
    filter_program_codes,
)
from careroster.plans.screening.inputs import check_inputs
from careroster.profiles import PROFILES, Profile
from careroster.sources.storage import StoredTable
from careroster.sources.tables import (
    Source,
    Tables,
    load_code_lists_with_rules,
    filter_valid_mrns,
    filter_by_facilities,
    open_tables,
    patient_codes,
    roster,
)
from careroster.workspace import resolve_output_folder


def backfill_eligibility_periods(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Write one row per period in which a patient was eligible with the same programs and device.

    Each day is evaluated from the rows loaded by the end of that day, using the current code lists.
    `valid_to` is exclusive, and `end_reason` is `changed`, `excluded` or `rejected`; both are null
    for open periods. Each run is a full refresh of `<output>/eligibility_periods`.
    """
    tables = open_tables(spark, source)
    check_inputs(tables, profiles)
    program_profiles = [profile for profile in profiles if profile.has_programs]
    code_lists = (
        load_code_lists_with_rules(tables, program_profiles)
        if program_profiles
        else None
    )

    exclusions = filter_valid_mrns(filter_by_facilities(tables["exclusions"], profiles))
    loads = [
        exclusions.select(
            *PATIENT, _load_date(), lit(True).alias("excluded"), *_empty_match_columns()
        )
    ]
    loads += [_get_roster_loads(tables, profile, code_lists) for profile in profiles]
    if diagnosis_profiles := [
        profile for profile in profiles if profile.diagnosis_table
    ]:
        loads.append(
            _get_first_code_loads(
                filter_by_facilities(patient_codes(tables), diagnosis_profiles),
                code_lists,
            )
        )

    periods = _collapse_into_periods(
        _compute_daily_plans(union_all(loads), program_profiles)
    )
    folder = f"{resolve_output_folder(spark, 'eligibility_periods', output_dir)}/eligibility_periods"
    return StoredTable(spark, folder).write(periods, "backfill")


def _load_date() -> Column:
    return to_date("loaded_at").alias("day")


def _empty_match_columns() -> list[Column]:
    rule = (
        lit(None).cast("struct<rule_row_id: bigint, rpm_device: string>").alias("rule")
    )
    return [*(lit(0).cast("bigint").alias(program.count) for program in PROGRAMS), rule]


def _rule() -> Column:
    return col("rule").dropFields("code", "rpm_data_point").alias("rule")


def _get_roster_loads(
    tables: Tables, profile: Profile, code_lists: CodeLists | None
) -> DataFrame:
    """Return a `row` struct per roster row with its gate result and row-level code matches."""
    df = filter_valid_mrns(roster(tables, profile))
    match_columns = _empty_match_columns()
    if profile.code_columns:
        df = match_row_codes(
            with_row_codes(df, profile.code_columns), code_lists, profile.name
        )
        match_columns = [
            *(code_count(program.codes).alias(program.count) for program in PROGRAMS),
            _rule(),
        ]
    row = struct("row_id", (~fails_any_gate(profile)).alias("passes"), *match_columns)
    return df.select(
        lit(profile.name).alias("facility"), "mrn", _load_date(), row.alias("row")
    )


def _get_first_code_loads(codes: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return one row per patient and program code, with the code's earliest load date."""
    counts = [
        col(program.marker).cast("bigint").alias(program.count) for program in PROGRAMS
    ]
    grouped = filter_program_codes(codes, code_lists).groupBy(
        *PATIENT, "code", *counts, _rule()
    )
    return grouped.agg(F.min(_load_date()).alias("day")).drop("code")


def _compute_daily_plans(
    loads: DataFrame, program_profiles: Sequence[Profile]
) -> DataFrame:
    """Compute `excluded` and `plan` (null if ineligible) for each patient and load date."""
    agg_funcs = {"row": F.min, "rule": F.min, "excluded": F.max}
    agg_funcs |= {program.count: F.sum for program in PROGRAMS}
    running_window = Window.partitionBy(*PATIENT).orderBy("day")
    daily_df = (
        loads.groupBy(*PATIENT, "day")
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .withColumns(
            {name: func(name).over(running_window) for name, func in agg_funcs.items()}
        )
    )
    criteria_met = {
        program: col("row")[program.count] + coalesce(program.count, lit(0))
        >= program.codes_needed
        for program in PROGRAMS
    }
    needs_program = col("facility").isin([profile.name for profile in program_profiles])
    qualifies = ~needs_program | any_of(criteria_met.values())
    plan = struct(
        *(
            when(met, program.name).alias(program.label)
            for program, met in criteria_met.items()
        ),
        coalesce("row.rule", "rule")["rpm_device"].alias("rpm_device"),
    )
    is_eligible = col("row.passes") & ~is_true("excluded") & qualifies
    return daily_df.select(
        *PATIENT, "day", "excluded", when(is_eligible, plan).alias("plan")
    )


def _collapse_into_periods(daily_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*PATIENT).orderBy("day")
    change_reason = when(isnotnull("plan"), "changed").when(col("excluded"), "excluded")
    period_end_columns = {
        "valid_to": lead("day").over(window),
        "end_reason": lead(change_reason.otherwise("rejected")).over(window),
    }
    return (
        daily_df.withColumn("before", lag("plan").over(window))
        .where(~col("plan").eqNullSafe(col("before")))
        .withColumns(period_end_columns)
        .where(isnotnull("plan"))
        .select(
            *PATIENT, col("day").alias("valid_from"), "valid_to", "plan.*", "end_reason"
        )
    )
