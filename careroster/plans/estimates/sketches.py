"""Estimates of patient counts, load delays, catch-all accounts and overlap between facilities."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from careroster.functions.codes import category
from careroster.functions.dates import hours_between, month_start
from careroster.functions.text import folded
from careroster.layouts import NAME_AND_BIRTH
from careroster.operators.frames import inline_table
from careroster.profiles import PROFILES, Profile, filter_profiles_by_columns
from careroster.sources.tables import Source, open_tables, patient_codes, rosters

HYPERLOGLOG_BITS = 13  # standard error of 1.2 percent
THETA_BITS = 18  # standard error of 0.2 percent
QUANTILE_SKETCH_SIZE = 3_000  # rank error within 0.1 percent
TRACKED_ITEMS_FACTOR = 15  # count error within a quarter of the share threshold
MAX_TRACKED_ITEMS = 1_000_000  # the largest sketch that Spark supports

MERGE_BUCKETS = 256
DELAY_QUANTILES = {"p50_hours": 0.5, "p95_hours": 0.95, "p99_hours": 0.99}


def approx_code_prevalence(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patients per diagnosis category, for each facility and overall (`all`)."""
    sketch = hll_sketch_agg("mrn", HYPERLOGLOG_BITS)
    per_facility = (
        patient_codes(open_tables(spark, source))
        .groupBy("facility", category("code").alias("category"))
        .agg(
            count("*").alias("mentions"), hll_sketch_estimate(sketch).alias("patients")
        )
    )
    # Each patient belongs to one facility, so the per-facility estimates are additive.
    return (
        per_facility.withColumn("facility", explode(array("facility", lit("all"))))
        .groupBy("facility", "category")
        .agg(F.sum("mentions").alias("mentions"), F.sum("patients").alias("patients"))
    )


def approx_load_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the hours from charting to loading a diagnosis, by facility and month."""
    group_keys = ["facility", "noted_month"]
    sketch = kll_sketch_agg_double(
        hours_between("noted_at", "loaded_at"), QUANTILE_SKETCH_SIZE
    )
    monthly_sketches = (
        open_tables(spark, source)["patient_diagnoses"]
        .dropna(subset="noted_at")
        .withColumns({"noted_month": month_start("noted_at"), "lane": _merge_bucket()})
        .groupBy(*group_keys, "lane")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in DELAY_QUANTILES.items()
    }
    return monthly_sketches.withColumns(quantiles).drop("sketch")


def approx_catch_all_accounts(
    spark: SparkSession, source: Source, *, share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter MRNs that account for about `share` or more of a facility's diagnosis rows.

    The sketch grows as `share` shrinks. Raises ValueError if `share` is too small for any sketch.
    """
    if not TRACKED_ITEMS_FACTOR / MAX_TRACKED_ITEMS <= share <= 1:
        raise ValueError(
            f"share must be from {TRACKED_ITEMS_FACTOR / MAX_TRACKED_ITEMS} to 1, not {share}"
        )
    num_tracked_items = lit(
        min(math.ceil(TRACKED_ITEMS_FACTOR / share), MAX_TRACKED_ITEMS)
    )
    partial_sketches = (
        open_tables(spark, source)["patient_diagnoses"]
        .withColumn("lane", _merge_bucket())
        .groupBy("facility", "lane")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("mrn"), num_tracked_items
            ).alias("sketch"),
        )
    )
    facility_sketches = partial_sketches.groupBy("facility").agg(
        F.sum("rows").alias("facility_rows"),
        call_function("approx_top_k_combine", col("sketch"), num_tracked_items).alias(
            "sketch"
        ),
    )
    # At most 1 / share accounts can reach the threshold; double that to allow for estimation error.
    top_k = lit(math.ceil(2 / share))
    accounts = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    return (
        facility_sketches.select(
            "facility", accounts.alias("mrn", "estimated_rows"), "facility_rows"
        )
        .dropna(subset="mrn")
        .where(col("estimated_rows") >= share * col("facility_rows"))
    )


def approx_facility_overlap(
    spark: SparkSession, source: Source, *, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Estimate how many people each pair of facilities shares, matched by name and birth date."""
    profiles = filter_profiles_by_columns(profiles, *NAME_AND_BIRTH)
    normalized_columns = (folded(column).alias(column) for column in NAME_AND_BIRTH)
    sketches = (
        rosters(open_tables(spark, source), profiles)
        .select("facility", *normalized_columns)
        .dropna()
        .withColumn("lane", _merge_bucket())
        .groupBy("facility", "lane")
        .agg(theta_sketch_agg(xxhash64(*NAME_AND_BIRTH), THETA_BITS).alias("sketch"))
        .groupBy("facility")
        .agg(theta_union_agg("sketch", THETA_BITS).alias("sketch"))
    )
    facility_names = sorted(profile.name for profile in profiles)
    facility_pairs = [
        {"facility_a": a, "facility_b": b} for a, b in combinations(facility_names, 2)
    ]
    sketch_pairs = (
        inline_table(spark, facility_pairs, "facility_a string, facility_b string")
        .join(sketches.toDF("facility_a", "a"), "facility_a", "left")
        .join(sketches.toDF("facility_b", "b"), "facility_b", "left")
    )
    return sketch_pairs.select(
        "facility_a",
        "facility_b",
        theta_sketch_estimate("a").alias("persons_a"),
        theta_sketch_estimate("b").alias("persons_b"),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("shared"),
    ).fillna(0)


def _merge_bucket() -> Column:
    """Return a bucket for two-stage merging, so no task receives a large sketch from every task."""
    return spark_partition_id() % MERGE_BUCKETS
