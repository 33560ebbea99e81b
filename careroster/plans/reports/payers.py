"""Evaluate insurance rules against the payer names found in roster exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from careroster.functions.text import ascii_lower, is_not_blank
from careroster.operators.flags import fails
from careroster.operators.frames import inline_table
from careroster.profiles import PROFILES, Profile
from careroster.sources.tables import (
    Source,
    by_facility,
    first_rows,
    open_tables,
    rosters,
)


def payer_rule_matrix(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Count each roster's patients who pass each profile's insurance rules, to compare profiles."""
    rules = [
        rule
        for profile in profiles
        for rule in (profile.primary, profile.secondary)
        if rule
    ]
    columns = dict.fromkeys(rule.column for rule in rules)
    rule_results = [
        struct(
            lit(profile.name).alias("profile"),
            (~fails(profile.primary)).alias("primary"),
            (~fails(profile.secondary)).alias("secondary"),
        )
        for profile in profiles
    ]
    counts = (
        first_rows(open_tables(spark, source), profiles, columns)
        .select("facility", inline(array(*rule_results)))
        .groupBy("facility", "profile")
        .agg(
            count("*").alias("patients"),
            count_if("primary").alias("primary_pass"),
            count_if("secondary").alias("secondary_pass"),
            count_if(col("primary") & col("secondary")).alias("both_pass"),
        )
    )
    combinations = [
        {"facility": facility.name, "profile": profile.name}
        for facility in profiles
        for profile in profiles
    ]
    matrix = inline_table(spark, combinations, "facility string, profile string")
    return matrix.join(counts, matrix.columns, "left").fillna(0)


def payer_spellings(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """List each facility's primary insurance spellings and whether its rule accepts them.

    `needs_review` flags Original Medicare that is rejected and Medicare Advantage that is accepted.
    """
    spellings = (
        rosters(open_tables(spark, source), profiles)
        .dropna(subset="primary_insurance")
        .groupBy("facility", "primary_insurance")
        .agg(
            count("*").alias("row_count"),
            count_distinct(when(is_not_blank("mrn"), col("mrn"))).alias("patients"),
        )
        .withColumn(
            "accepted", by_facility(profiles, lambda profile: ~fails(profile.primary))
        )
    )
    payer_name = ascii_lower("primary_insurance")
    is_advantage = payer_name.contains("adv")
    is_original_medicare = payer_name.contains("medicare") & ~is_advantage
    needs_review = when(col("accepted"), is_advantage).otherwise(is_original_medicare)
    return spellings.withColumn("needs_review", needs_review)
