"""Group ordered rows into runs of equal values (gaps and islands), with hot-key skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from careroster.operators.ordering import exclusive_running_sum, with_range_block
from careroster.operators.skew import find_hot_keys, mark_hot_keys


def number_runs(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Add `run`, a 1-based index of each key's runs of consecutive rows with equal `value_col`.

    Hot keys are range-partitioned into blocks on the numeric column `order_by`, and runs are
    numbered per block. Only the block summaries are then combined to compute each block's offset.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return _number_runs_in_group(df, keys, order_by, value_col)

    is_hot = isnotnull("_hot")
    block_keys = [*keys, "_block"]
    bucketed = mark_hot_keys(with_range_block(df, order_by, "_block"), hot_keys, keys)
    offsets = _block_offsets(
        _number_runs_in_group(bucketed.where(is_hot), block_keys, order_by, value_col),
        keys,
        value_col,
    )

    bucketed = bucketed.select(
        *df.columns, when(is_hot, col("_block")).otherwise(0).alias("_block")
    )
    runs = _number_runs_in_group(bucketed, block_keys, order_by, value_col).join(
        offsets, block_keys, "left"
    )
    return runs.select(
        *df.columns, (col("run") + coalesce("_offset", lit(0))).alias("run")
    )


def _number_runs_in_group(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    # Wrap in a struct to distinguish a null value from a missing previous row.
    is_run_start = ~lag(struct(value_col)).over(window).eqNullSafe(struct(value_col))
    return df.withColumn("run", is_run_start).withColumn(
        "run", count_if("run").over(window)
    )


def _block_offsets(runs: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each block's run number offset. A run that spans blocks is counted once."""
    blocks = runs.groupBy(*keys, "_block").agg(
        min_by(struct(value_col), "run").alias("opening"),
        max_by(struct(value_col), "run").alias("closing"),
        F.max("run").alias("runs"),
    )
    prev_closing = lag("closing").over(Window.partitionBy(*keys).orderBy("_block"))
    blocks = blocks.withColumn(
        "continued", prev_closing.eqNullSafe(col("opening")).cast("int")
    )
    prior_run_count = exclusive_running_sum(
        col("runs") - col("continued"), keys, ["_block"]
    )
    return blocks.select(
        *keys, "_block", (prior_run_count - col("continued")).alias("_offset")
    )
