"""Skew-aware operators match standard Spark results and spread hot keys across partitions."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from careroster.operators import skew
from careroster.operators.ordering import number_rows
from careroster.operators.runs import number_runs
from careroster.operators.skew import enrich_by_key, repartition_matching_rows
from tests.support import to_multiset, session_settings

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 10 + ["warm"] * 5 + [f"k{n}" for n in range(15)]
    row_ids = [*rng.sample(range(-100, 10_000), 598), -(2**62), 2**62]
    values = [
        (row_id, rng.choice(keys), rng.choice(["a", "a", "a", "b", None]))
        for row_id in row_ids
    ]
    return spark.createDataFrame(values, "row_id bigint, key string, value string")


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("listed_keys", [1, skew.MAX_HOT_KEYS])
def test_salting_preserves_results(spark, rows, salted, monkeypatch, listed_keys):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", listed_keys)
    lookup_rows = [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("absent", 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, fact int")
    enriched_df = enrich_by_key(
        rows,
        ["key"],
        ["row_id"],
        aggregates={"first": F.min("row_id")},
        lookups=[lookup_df],
    )

    expected_df = rows.withColumn(
        "first", F.min("row_id").over(Window.partitionBy("key"))
    ).join(lookup_df, "key", "left")
    assert enriched_df.columns == [*rows.columns, "first", "fact"]
    assert to_multiset(enriched_df) == to_multiset(
        expected_df.select(enriched_df.columns)
    )


def test_hot_key_is_distributed_across_partitions(spark, salted):
    skewed_df = spark.range(4000).select(
        col("id").alias("row_id"),
        (col("id") / 3990).cast("int").alias("key"),
        (col("id") % 3).alias("value"),
    )
    lookup_df = skewed_df.groupBy("key").count()
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 0.99
        aggregates = {"first": F.min("row_id")}
        assert (
            max_partition_fraction(
                enrich_by_key(
                    skewed_df,
                    ["key"],
                    ["row_id"],
                    aggregates=aggregates,
                    lookups=[lookup_df],
                )
            )
            < 0.3
        )
        assert (
            max_partition_fraction(number_rows(skewed_df, ["key"], ["row_id"], "place"))
            < 0.3
        )
        assert (
            max_partition_fraction(number_runs(skewed_df, ["key"], "row_id", "value"))
            < 0.3
        )


@pytest.mark.parametrize("listed_keys", [0, 1, skew.MAX_HOT_KEYS])
def test_repartitioning_returns_each_matching_row_once(
    spark, rows, salted, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", listed_keys)
    keys = ["hot", "hot", "warm", "k3", "k3", None, "absent"]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    matched_rows = (
        repartition_matching_rows(rows, keys_df, ["key"])
        .select(*rows.columns, "piece")
        .collect()
    )

    expected_df = rows.join(keys_df, "key", "left_semi").select(rows.columns)
    assert to_multiset(row[:-1] for row in matched_rows) == to_multiset(expected_df)
    unsalted_keys = {row.key for row in matched_rows if row.piece == 0}
    assert unsalted_keys.isdisjoint(row.key for row in matched_rows if row.piece > 0)


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, salted):
    skewed_df = spark.range(4000, numPartitions=64).select(
        (col("id") / 3990).cast("int").alias("key")
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            max_partition_fraction(
                repartition_matching_rows(skewed_df, skewed_df, ["key"])
            )
            < 0.3
        )


def test_rows_are_numbered_without_gaps(rows):
    keyed_df = rows.dropna(subset="key")
    expected_df = keyed_df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("row_id"))
    )
    assert to_multiset(
        number_rows(keyed_df.repartition(5), ["key"], ["row_id"], "place")
    ) == to_multiset(expected_df)


def test_run_numbering_continues_across_block_boundaries(rows):
    keyed_df = rows.dropna(subset="key")
    sorted_rows = sorted(keyed_df.collect(), key=lambda row: (row.key, row.row_id))
    expected = [
        (*row, run_number)
        for _, key_rows in groupby(sorted_rows, lambda row: row.key)
        for run_number, (_, run_rows) in enumerate(
            groupby(key_rows, lambda row: row.value), start=1
        )
        for row in run_rows
    ]
    assert to_multiset(
        number_runs(keyed_df, ["key"], "row_id", "value")
    ) == to_multiset(expected)
