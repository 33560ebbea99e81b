"""Exact-size random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, xxhash64

from careroster.operators.frames import broadcast_if_few_rows
from careroster.operators.ordering import exclusive_running_sum
from careroster.operators.skew import get_salt_count
from careroster.workspace import checkpoint_frame


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    percent: int,
    seed: int,
) -> DataFrame:
    """Sample `percent` of each stratum's rows, rounded up, and add `stratum_rows`.

    Selects the rows with the lowest hash of the seed and the unique key `id_cols`, so the sample is
    independent of input order and partitioning. Rows are first counted per hash-range block, and
    only the blocks within the quota are ranked, each independently.
    """
    block_bits = get_salt_count(df.sparkSession).bit_length()
    row_hash = xxhash64(lit(seed), *id_cols)
    hashed = checkpoint_frame(
        df.withColumns(
            {"_ticket": row_hash, "_block": shiftright(row_hash, 64 - block_bits)}
        )
    )
    block_keys = [*strata, "_block"]
    counts = hashed.groupBy(*block_keys).count()
    blocks = counts.select(
        *block_keys,
        F.sum("count").over(Window.partitionBy(*strata)).alias("stratum_rows"),
        exclusive_running_sum("count", strata, ["_block"]).alias("_before"),
    )

    within_quota = col("_before") * 100 < col("stratum_rows") * percent
    blocks = checkpoint_frame(blocks.where(within_quota))
    candidates = hashed.join(broadcast_if_few_rows(blocks, blocks.count()), block_keys)
    row_in_block = row_number().over(
        Window.partitionBy(*block_keys).orderBy("_ticket", *id_cols)
    )
    ranked = candidates.withColumn("_before", col("_before") + row_in_block - 1)
    return ranked.where(within_quota).select(*df.columns, "stratum_rows")
