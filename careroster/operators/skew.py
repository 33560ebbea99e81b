"""Per-key aggregations and joins that stay parallel under data skew.

A walk-in account, a blank record number or a care home's phone can appear on a third of all rows. A
plain window or join would send those rows to one task, and adaptive query execution splits neither
a window nor a join with a freshly aggregated side. These operators salt such hot keys instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from careroster.operators.frames import left_join, alias_columns

HOT_KEY_ROWS_SETTING = "spark.careroster.hotKeyRows"
HOT_KEY_ROWS = 5_000

# Sets the sampling fraction: the expected number of sampled rows for a key at the hot threshold.
SAMPLED_ROWS_PER_KEY = 25

# Caps the broadcast list of salted keys. A key beyond the cap has under 1/10,000 of the rows and
# is processed unsalted, with the same result.
MAX_HOT_KEYS = 10_000


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salts needed to spread a large group over all shuffle partitions."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def enrich_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    *,
    aggregates: Mapping[str, Column] | None = None,
    lookups: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add per-key aggregates to each row and left join the lookups, shuffling `rows` only once.

    The key columns are sampled eagerly, so `rows` should be a scan or a checkpoint.

    Args:
        rows: The rows to enrich. Keys may be skewed.
        keys: The key columns. Null keys form one group for aggregates and match no lookup row.
        salt_by: Columns that distinguish rows with the same key. They are hashed to derive the
            salt, so salting is deterministic across task retries.
        aggregates: New columns, each a fixed-size aggregate over all rows of the key.
        lookups: Tables with the key columns and one or a few rows per key.
    """
    aggregates = aggregates or {}
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        window = Window.partitionBy(*keys)
        agg_columns = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return _join_lookups(rows.withColumns(agg_columns), lookups, keys)

    salt_count = coalesce("_hot._salts", lit(1))
    row_salt = pmod(xxhash64(*salt_by), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    window = Window.partitionBy(*keys, "_salt")
    agg_columns = {
        name: when(isnull("_hot"), aggregate.over(window)).otherwise(col("_hot")[name])
        for name, aggregate in aggregates.items()
    }
    hot_key_aggregates = (
        _with_aggregates(hot_keys, rows, keys, aggregates) if aggregates else hot_keys
    )
    salted = (
        mark_hot_keys(rows, hot_key_aggregates, keys)
        .withColumn("_salt", row_salt)
        .withColumns(agg_columns)
    )
    replicated_lookups = [
        mark_hot_keys(lookup, hot_keys, keys)
        .withColumn("_salt", all_salts)
        .drop("_hot")
        for lookup in lookups
    ]
    return _join_lookups(
        salted.drop("_hot"), replicated_lookups, [*keys, "_salt"]
    ).drop("_salt")


def repartition_matching_rows(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in `keys_df`, shuffled once by the keys and a salt column `piece`.

    Grouping by both needs no further shuffle. Rows of a non-hot key all get salt 0; rows of a hot
    key are distributed over salts from 1 up, even if they are duplicates. Null keys never match.

    The key columns are sampled eagerly, so `rows` should be a scan or a checkpoint. This also
    keeps salting deterministic across task retries.
    """
    keys_df = keys_df.select(*keys).distinct()
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        rows, keys_df = (df.withColumn("piece", lit(0)) for df in (rows, keys_df))
    else:
        hot_salt = pmod(xxhash64(*rows.columns, spark_partition_id()), "_hot._salts")
        row_salt = coalesce(hot_salt + 1, lit(0))
        all_salts = explode(sequence(lit(0), coalesce("_hot._salts", lit(0))))
        rows = (
            mark_hot_keys(rows, hot_keys, keys)
            .withColumn("piece", row_salt)
            .drop("_hot")
        )
        keys_df = (
            mark_hot_keys(keys_df, hot_keys, keys)
            .withColumn("piece", all_salts)
            .drop("_hot")
        )
    # Each task hashes only its partition of the distinct keys and avoids sorting the larger side.
    return rows.join(keys_df.hint("shuffle_hash"), [*keys, "piece"])


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect hot keys by sampling. Return None if there are none.

    Sampling affects only which keys are salted, never the query result.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, SAMPLED_ROWS_PER_KEY / threshold)
    salt_count = ceil(col("_rows") / (fraction * threshold))
    hot_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .where(salt_count > 1)
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .select(
            struct(*keys).alias("_hot_key"),
            struct(least(salt_count, lit(get_salt_count(spark))).alias("_salts")).alias(
                "_hot"
            ),
        )
    )
    # Collect the list to the driver so that all sides of a join salt the same keys.
    collected = hot_keys.toArrow()
    return (
        spark.createDataFrame(collected, hot_keys.schema)
        if collected.num_rows
        else None
    )


def mark_hot_keys(rows: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_hot`, a struct with the salt count for hot keys and null for all other keys."""
    join_condition = struct(*keys) == col("_hot_key")
    return rows.join(broadcast(hot), join_condition, "left").drop("_hot_key")


def _with_aggregates(
    hot: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add each hot key's exact aggregates to `_hot`. Each task shuffles one row per hot key."""
    hot_rows = rows.join(broadcast(hot), struct(*keys) == col("_hot_key"))
    aggregated = hot_rows.groupBy("_hot_key", "_hot").agg(*alias_columns(aggregates))
    return aggregated.select(
        "_hot_key", struct("_hot._salts", *aggregates).alias("_hot")
    )


def _join_lookups(
    rows: DataFrame, lookups: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    for lookup in lookups:
        rows = left_join(rows, lookup, keys)
    return rows
