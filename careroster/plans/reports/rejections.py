"""Reports on roster rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    count_if,
    posexplode,
    size,
    when,
)

from careroster.functions.logic import any_of
from careroster.layouts import PATIENT
from careroster.operators.frames import inline_table, alias_columns
from careroster.operators.sampling import stratified_sample
from careroster.operators.schema import FLAG_COLUMN
from careroster.plans.screening.verdicts import REJECTION_REASONS, verdicts
from careroster.profiles import PROFILES, Profile
from careroster.sources.tables import Source, open_tables


def rejection_reasons(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Return a flag per rejection rule, plus the overall flag, for every roster row."""
    verdicts_df = verdicts(open_tables(spark, source), profiles)
    return verdicts_df.select(
        "facility", "row_id", "mrn", *REJECTION_REASONS, FLAG_COLUMN
    )


def screening_funnel(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Count the rows that each screening rule receives and removes, per facility.

    `rows_flagged` ignores rule order, and `sole_reason` counts the rows that would be enrolled
    without the rule.
    """
    verdicts_df = verdicts(open_tables(spark, source), profiles)
    flag_counts = verdicts_df.groupBy(
        "facility", array(*REJECTION_REASONS).alias("flags")
    ).count()
    steps = flag_counts.select("*", posexplode("flags").alias("earlier", "flagged"))

    flagged = col("flagged")
    reached = ~array_contains(F.slice("flags", 1, col("earlier")), True)
    metrics = {
        "rows_in": reached,
        "rows_removed": reached & flagged,
        "rows_out": reached & ~flagged,
        "rows_flagged": flagged,
        "sole_reason": flagged & (size(array_remove("flags", False)) == 1),
    }
    sums = {
        name: F.sum(when(condition, col("count")))
        for name, condition in metrics.items()
    }
    counts = steps.groupBy("facility", (col("earlier") + 1).alias("step")).agg(
        *alias_columns(sums)
    )

    all_steps = [
        {"facility": profile.name, "step": step, "rule_name": reason}
        for profile in profiles
        for step, reason in enumerate(REJECTION_REASONS, start=1)
    ]
    all_steps_df = inline_table(
        spark, all_steps, "facility string, step int, rule_name string"
    )
    return all_steps_df.join(counts, ["facility", "step"], "left").fillna(0)


def lost_to_first_row(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Find patients whose first row is rejected but who have a later row that would pass."""
    screening_reasons = [
        reason for reason in REJECTION_REASONS if reason != "duplicate"
    ]
    first_reason = coalesce(
        *(when(col(reason), reason) for reason in screening_reasons)
    )
    would_pass = col("duplicate") & ~any_of(map(col, screening_reasons))
    patients = (
        verdicts(open_tables(spark, source), profiles)
        .groupBy(*PATIENT, "first_row_id")
        .agg(
            F.max(when(~col("duplicate"), first_reason)).alias("first_reason"),
            F.min(when(would_pass, col("row_id"))).alias("passing_row_id"),
            count_if(would_pass).alias("passing_rows"),
        )
    )
    return patients.dropna(subset=["first_reason", "passing_row_id"])


def audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    profiles: Sequence[Profile] = PROFILES,
    percent: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample, stratified by facility and rejection flag."""
    df = verdicts(open_tables(spark, source), profiles).select(
        "facility", "row_id", "mrn", FLAG_COLUMN
    )
    return stratified_sample(
        df, ["facility", FLAG_COLUMN], ["facility", "row_id"], percent, seed
    )
