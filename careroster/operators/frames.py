"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, min_by, struct

from careroster import filesystem

BROADCAST_FILES = 32
BROADCAST_BYTES = 4 * 1024 * 1024
BROADCAST_ROWS = 500_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by literal name, since export headers may contain dots and backticks."""
    return df.selectExpr(*("`" + name.replace("`", "``") + "`" for name in names))


def left_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup, keeping the column order of `rows` and appending the non-key columns."""
    value_cols = [column for column in lookup.columns if column not in keys]
    return select_columns(
        rows.join(lookup, list(keys), "left"), [*rows.columns, *value_cols]
    )


def inline_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few config rows. Arrow embeds it in the plan with a known size."""
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)), schema)


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a lookup is small enough to broadcast, based on its input files.

    The lookup must be no larger than its input, as is the case after filters and aggregations.
    """
    files = lookup.inputFiles()
    if not 0 < len(files) <= BROADCAST_FILES:
        return False
    spark = lookup.sparkSession
    return (
        sum(filesystem.size(spark, unquote(file)) for file in files) <= BROADCAST_BYTES
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a manually maintained lookup if it is small enough; otherwise Spark shuffles it."""
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def broadcast_if_few_rows(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a narrow table if its row count is low enough; otherwise Spark shuffles it."""
    return broadcast(df) if rows <= BROADCAST_ROWS else df


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str = "row_id"
) -> DataFrame:
    """Return the row with the lowest `order_by` per key, using map-side partial aggregation."""
    value_cols = [column for column in rows.columns if column not in keys]
    earliest = min_by(struct(*value_cols), order_by).alias("_earliest")
    return rows.groupBy(*keys).agg(earliest).select(*keys, "_earliest.*")
