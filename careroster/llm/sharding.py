"""Range partitioning of a corpus into shards of equal byte size using histogram sort.

Follows Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (ICPP 1993). All
partitions count their exact bytes between candidate key boundaries (probes). The probes are refined
wherever none is close enough to a target boundary. Only then are the rows shuffled, once.

Each shard is split further into sorted runs, one per task, so that no task sorts a whole shard. The
histogram also counts rows, so each run can assign row numbers without coordinating with the others.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    split,
    xxhash64,
)

from careroster.llm.documents import integer_divide, unique_column_name, text_or_empty
from careroster.llm.staging import Scratch

ROW_OVERHEAD_BYTES = 16
PROBES_PER_BOUNDARY = 16
MAX_RUNS = 16_384

_KEY_BITS = 62
_TIE_BITS = 24


class _HistogramBin(NamedTuple):
    """The key range between two probes, with cumulative byte and row counts of all smaller keys."""

    least: int
    greatest: int
    bytes_below: int
    rows_below: int


def shard_by_bytes(
    docs_df: DataFrame, num_shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus 16), `shard` and `slot` (0-based index in a shard).

    Documents are ordered pseudo-randomly, with identical texts adjacent. A group of identical texts
    is split only where a shard boundary must fall inside it, so it may be larger than a shard. Rows
    with the same `doc_id` and text stay together and get consecutive slots.

    A shard's byte size differs from the mean by at most `tolerance` times the mean, or by the size
    of the largest document if that is greater. With few documents, some shards stay empty. A null
    text counts as zero bytes, and a null `doc_id` is treated as a regular value.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs_df.sparkSession
    key_col = unique_column_name(docs_df, "key")
    run_col = unique_column_name(docs_df, "run")
    size = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    keyed_df = docs_df.withColumns({key_col: _sort_key(seed), "size": size})

    num_tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_RUNS)
    runs_per_shard = math.ceil(num_tasks / num_shards)
    with Scratch(spark, "sharding") as scratch:
        sizes_df = scratch.table(
            "sizes", keyed_df.select(col(key_col).alias("key"), "size")
        )
        starts = _run_starts(sizes_df, num_shards, runs_per_shard, tolerance)

    slot_offsets = [
        start.rows_below - starts[run_index - run_index % runs_per_shard].rows_below
        for run_index, start in enumerate(starts)
    ]
    index_in_run = (
        row_number().over(Window.partitionBy(run_col).orderBy(key_col, "doc_id")) - 1
    )
    return (
        _with_bucket_index(
            keyed_df, key_col, [start.least for start in starts[1:]], run_col
        )
        .repartitionById(len(starts), run_col)
        .withColumn("shard", integer_divide(col(run_col), runs_per_shard).cast("int"))
        .withColumn(
            "slot", get(_long_array_literal(slot_offsets), col(run_col)) + index_in_run
        )
        .drop(key_col, run_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key(seed: int) -> Column:
    text_hash = xxhash64(lit(seed), text_or_empty())
    id_hash = xxhash64(lit(seed), "doc_id")
    high_bits = shiftrightunsigned(text_hash, 64 - _KEY_BITS + _TIE_BITS)
    return shiftleft(high_bits, _TIE_BITS) + shiftrightunsigned(id_hash, 64 - _TIE_BITS)


def _run_starts(
    sizes_df: DataFrame, num_shards: int, runs_per_shard: int, tolerance: float
) -> list[_HistogramBin]:
    """Return the first bin of each run. Shard boundaries do not depend on the number of runs."""
    bins = _build_histogram(sizes_df, [])
    total_bytes = bins[-1].bytes_below
    shard_targets = [total_bytes * shard / num_shards for shard in range(1, num_shards)]
    shard_bounds = [
        bins[0],
        *_find_shard_boundaries(
            sizes_df, bins, shard_targets, tolerance * total_bytes / num_shards / 2
        ),
        bins[-1],
    ]
    run_targets = [
        start.bytes_below
        + (stop.bytes_below - start.bytes_below) * run / runs_per_shard
        for start, stop in zip(shard_bounds, shard_bounds[1:])
        for run in range(1, runs_per_shard)
    ]
    run_bounds = iter(
        _find_shard_boundaries(
            sizes_df, bins, run_targets, total_bytes / num_shards / runs_per_shard / 4
        )
    )
    starts = []
    for start, stop in zip(shard_bounds, shard_bounds[1:]):
        starts += [
            start,
            *(
                min(max(next(run_bounds), start), stop)
                for _ in range(1, runs_per_shard)
            ),
        ]
    return starts


def _find_shard_boundaries(
    sizes_df: DataFrame,
    bins: list[_HistogramBin],
    targets: Sequence[float],
    tolerance_bytes: float,
) -> list[_HistogramBin]:
    """Return a bin starting within `tolerance_bytes` of each target byte offset, or the nearest."""
    if len(bins) == 1:
        return bins * len(targets)
    while True:
        byte_offsets = [bin_.bytes_below for bin_ in bins]
        bounds = []
        probes = set()
        bins_to_refine = Counter()
        for target in targets:
            next_index = min(bisect_right(byte_offsets, target), len(bins) - 1)
            target_bin = bins[next_index - 1]
            next_bin = bins[next_index]
            bounds.append(
                min(
                    target_bin,
                    next_bin,
                    key=lambda bin_: abs(bin_.bytes_below - target),
                )
            )
            probes |= {target_bin.least, next_bin.least}
            if (
                abs(bounds[-1].bytes_below - target) > tolerance_bytes
                and target_bin.least < target_bin.greatest
            ):
                bins_to_refine[target_bin] += PROBES_PER_BOUNDARY
        if not bins_to_refine:
            return bounds
        for bin_, num_probes in bins_to_refine.items():
            width = bin_.greatest - bin_.least
            probes.update(
                bin_.least + width * step // num_probes
                for step in range(1, num_probes + 1)
            )
        bins = _build_histogram(sizes_df, sorted(probes))


def _build_histogram(sizes_df: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    """Return the non-empty bins between probes, followed by a sentinel bin above all keys."""
    bin_stats_df = (
        _with_bucket_index(sizes_df, "key", probes, "cell")
        .groupBy("cell")
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    bins, bytes_below, rows_below = [], 0, 0
    for _, min_key, max_key, num_bytes, num_rows in sorted(bin_stats_df.collect()):
        bins.append(_HistogramBin(min_key, max_key, bytes_below, rows_below))
        bytes_below = bytes_below + num_bytes
        rows_below = rows_below + num_rows
    return [*bins, _HistogramBin(2**_KEY_BITS, 2**_KEY_BITS, bytes_below, rows_below)]


def _with_bucket_index(
    df: DataFrame, key_col: str, bounds: Sequence[int], output_col: str
) -> DataFrame:
    """Add the number of sorted bounds at or below `key_col`, using an unrolled binary search."""
    depth = len(bounds).bit_length()
    padded = [*bounds, *[2**_KEY_BITS] * (2**depth - len(bounds))]
    df = df.withColumn(output_col, lit(0))
    for level in reversed(range(depth)):
        pivot = get(
            _long_array_literal(padded[2**level - 1 :: 2 ** (level + 1)]),
            col(output_col),
        )
        df = df.withColumn(
            output_col, 2 * col(output_col) + (pivot <= col(key_col)).cast("int")
        )
    return df


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal. Sending it as one string takes one JVM call regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
