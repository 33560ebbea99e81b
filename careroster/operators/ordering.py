"""Assign ordered row numbers without shuffling an entire group to one task.

Each group is range-partitioned into blocks. Rows are numbered within their block, and only the
per-block counts go through a window over the entire group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number

from careroster.operators.frames import select_columns
from careroster.operators.skew import get_salt_count

# More blocks would require a quantile summary too large to merge.
MAX_BLOCKS = 16_384


def with_range_block(
    df: DataFrame, order_by: str, block_col: str = "block"
) -> DataFrame:
    """Add a block number by bucketing the numeric column `order_by` into approximate quantiles."""
    num_blocks = min(get_salt_count(df.sparkSession), MAX_BLOCKS)
    probabilities = [index / num_blocks for index in range(1, num_blocks)]
    bounds = sorted(
        set(df.approxQuantile(order_by, probabilities, 0.5 / num_blocks))
    ) or [0.0]
    splits = [-math.inf, *bounds, math.inf]
    return Bucketizer(splits=splits, inputCol=order_by, outputCol=block_col).transform(
        df
    )


def exclusive_running_sum(
    value: Column | str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum `value` over the preceding rows of each key. Intended for aggregated, not raw, rows."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def number_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each key's rows consecutively from 1, ordered by `block_cols` and then `order_by`."""
    block_keys = [*keys, *block_cols]
    counts = df.groupBy(*block_keys).count()
    offsets = counts.select(
        *block_keys, exclusive_running_sum("count", keys, block_cols).alias("_offset")
    )
    row_in_block = row_number().over(Window.partitionBy(*block_keys).orderBy(*order_by))
    numbered = df.join(offsets, block_keys).withColumn(
        output_col, col("_offset") + row_in_block
    )
    return select_columns(numbered, [*df.columns, output_col])


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's rows consecutively from 1. The first `order_by` column must be numeric."""
    bucketed = with_range_block(df, order_by[0], "_block")
    return number_in_blocks(bucketed, keys, ["_block"], order_by, output_col).drop(
        "_block"
    )
