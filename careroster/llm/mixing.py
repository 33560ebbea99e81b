"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as needed, and split into
blocks with a fixed word count. Schedule slot `i` maps to its van der Corput point (`i` with its
bits reversed) and is assigned to the source whose cumulative target range contains that point.
A source's blocks fill its slots in order. The full mix therefore meets the targets to the word,
and every prefix meets them to within a few blocks.

To avoid skew, rows and slots are numbered in similarly sized buckets (`lot`), regardless of any
source's share. Only the table with one row per source is processed in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rank,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    try_divide,
    when,
)

from careroster.llm.documents import (
    WORD_PATTERN,
    integer_divide,
    hash_fraction,
    row_key,
    select_rows_by_key,
    text_or_empty,
)
from careroster.llm.staging import Scratch, stored
from careroster.operators.frames import broadcast_if_few_rows
from careroster.operators.ordering import number_in_blocks, exclusive_running_sum
from careroster.operators.skew import get_salt_count

# Weights keyed by source name, or a sequence of weights cycled over the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


class SourceMix(NamedTuple):
    """Per-document totals and the training schedule for a mix of sources.

    Attributes:
        documents: For every input row, its `row` key, `doc_id`, `source`, `size` in words, the
            `source_size` and `target` of its source, and the words `taken` across all epochs.
        schedule: For every document segment in a block, its `slot` (increasing, with gaps),
            `offset` in the block, `doc_id`, `source`, `epoch`, `start` word index and `length`.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> SourceMix:
    """Allocate `budget` times the corpus word count across the `source` values by weight.

    Each source is capped at `max_epochs` times its size, and any shortfall is redistributed to the
    others by weight. Null is treated as a separate source and sorts last. A source missing from a
    weight mapping contributes nothing. A null or blank text has size 0 and is never selected.
    Duplicate rows count as separate documents. The result depends only on the rows and `seed`.
    """
    spark = docs.sparkSession
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    with Scratch(spark, "mixing") as scratch:
        rows = docs.select(
            row_key("source").alias("row"), "doc_id", "source", word_count
        )
        doc_sizes = scratch.table("sizes", rows)
        targets = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
        sources = scratch.table("sources", _with_quotas(targets, block_words))
        num_sources, num_blocks = sources.agg(count("*"), F.sum("blocks")).first()
        shuffled = stored(
            "lined-up",
            _shuffle_within_sources(
                doc_sizes, broadcast_if_few_rows(sources, num_sources), seed
            ),
        )
        segments = _split_into_segments(shuffled, max_epochs, block_words)
        slots = _ranked_slots(sources, num_sources, num_blocks or 0)
        schedule = stored("schedule", segments.join(slots, ["source_number", "block"]))

    scheduled_words = schedule.groupBy("number").agg(F.sum("length").alias("taken"))
    documents = shuffled.join(scheduled_words, "number", "left").fillna(0, "taken")
    return SourceMix(
        documents.select(
            "row", "doc_id", "source", "size", "source_size", "target", "taken"
        ),
        schedule.select(
            "slot", "offset", "doc_id", "source", "epoch", "start", "length"
        ),
    )


def mixed_documents(docs: DataFrame, mix: SourceMix) -> DataFrame:
    """Return whole documents, each repeated as many times as it appears in the mix.

    A source's last block may truncate a document; that copy counts if at least half is scheduled.
    """
    copies = F.round(F.sum(col("taken") / col("size"))).alias("copies")
    copy_counts = mix.documents.where(col("taken") > 0).groupBy("row").agg(copies)
    return select_rows_by_key(docs, copy_counts, row_key("source"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming all earlier
    ones are capped gives a rate of words per unit weight for the rest; the true rate is the maximum.
    """
    global_window = Window.partitionBy()
    cap = col("source_size") * max_epochs
    fill_order = [try_divide(cap, "weight").asc_nulls_last(), "source_number"]
    remaining_words = F.sum("source_size").over(
        global_window
    ) * budget - exclusive_running_sum(cap, [], fill_order)
    remaining_window = Window.orderBy(*fill_order).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    rate = coalesce(F.max("rate").over(global_window), lit(0.0))
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("rows"))
        .withColumn(
            "source_number", rank().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", _source_weight(weights))
        .withColumn(
            "rate", try_divide(remaining_words, F.sum("weight").over(remaining_window))
        )
        .withColumn("target", least(cap.cast("double"), rate * col("weight")))
    )


def _source_weight(weights: Weights) -> Column:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("There must be weights, and none may be negative.")
    if isinstance(weights, Mapping):
        source = col("source")
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    return get(
        lit([float(weight) for weight in weights]), col("source_number") % len(weights)
    )


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota, block count, first point and bucket count."""
    row_fraction = col("rows") / F.sum("rows").over(Window.partitionBy())
    return (
        targets.withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", integer_divide(col("quota") + block_words - 1, block_words)
        )
        .withColumn(
            "first_point", exclusive_running_sum("blocks", [], ["source_number"])
        )
        .withColumn("lots", ceil(row_fraction * get_salt_count(targets.sparkSession)))
    )


def _shuffle_within_sources(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Shuffle each source's rows and add `position`, the row's word offset within its source."""
    source_lookup = sources.withColumnRenamed("source", "name")
    rows = (
        doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name")))
        .withColumn("draw", hash_fraction(lit(seed), "row"))
        .withColumn("lot", floor(col("draw") * col("lots")))
    )
    bucket_keys = ["source_number", "lot"]
    bucket_sizes = rows.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        *bucket_keys,
        exclusive_running_sum("size", bucket_keys[:1], ["lot"]).alias("lot_start"),
    )
    position = col("lot_start") + exclusive_running_sum(
        "size", bucket_keys, ["draw", "row"]
    )
    source_columns = ["source_number", "source_size", "target", "quota"]
    with_positions = rows.join(bucket_offsets, bucket_keys).withColumn(
        "position", position
    )
    with_positions = with_positions.select(
        *doc_sizes.columns, *source_columns, "position"
    )
    return with_positions.withColumn("number", monotonically_increasing_id())


def _split_into_segments(
    shuffled: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split each epoch's documents at block boundaries and truncate at the source's quota."""
    begin = col("begin")
    end = col("end")
    block_start = col("block") * block_words
    blocks = sequence(
        integer_divide(begin, block_words), integer_divide(end - 1, block_words)
    )
    segment_start = greatest(begin, block_start)
    return (
        shuffled.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("begin", col("epoch") * col("source_size") + col("position"))
        .withColumn("end", least(begin + col("size"), "quota"))
        .where(begin < end)
        .withColumn("block", explode(blocks))
        .select(
            *("source_number", "block", "number", "doc_id", "source", "epoch"),
            (segment_start - block_start).alias("offset"),
            (segment_start - begin).alias("start"),
            (least(end, block_start + block_words) - segment_start).alias("length"),
        )
    )


def _ranked_slots(sources: DataFrame, num_sources: int, num_blocks: int) -> DataFrame:
    """Return each `slot` with its source and its rank among that source's slots as `block`.

    The slot count is a power of two, so every point occurs exactly once. Slots whose point is past
    the last block are unused. Points are matched to sources with a binned range join, implemented
    as an equi-join on `cell`.
    """
    spark = sources.sparkSession
    num_bits = max(1, (num_blocks - 1).bit_length())
    num_bins = get_salt_count(spark) + num_sources
    bin_width = max(1, 2**num_bits // num_bins)
    first_point = col("first_point")
    last_point = col("first_point") + col("blocks") - 1
    bin_id = explode(
        sequence(
            integer_divide(first_point, bin_width),
            integer_divide(last_point, bin_width),
        )
    ).alias("cell")
    source_bins = sources.where(col("blocks") > 0).select(
        "source_number", "first_point", "blocks", bin_id
    )
    slots = (
        spark.range(2**num_bits)
        .select(
            col("id").alias("slot"), _reverse_bits(col("id"), num_bits).alias("point")
        )
        .withColumn("cell", integer_divide(col("point"), bin_width))
        .join(broadcast_if_few_rows(source_bins, 3 * num_bins), "cell")
        .where(col("point").between(first_point, last_point))
        .select(
            "source_number", "slot", integer_divide(col("slot"), bin_width).alias("lot")
        )
    )
    ranked = number_in_blocks(slots, ["source_number"], ["lot"], ["slot"], "rank")
    return ranked.select("source_number", "slot", (col("rank") - 1).alias("block"))


def _reverse_bits(value: Column, num_bits: int) -> Column:
    reversed_bits = (
        shiftleft(shiftright(value, bit).bitwiseAND(1), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return sum(reversed_bits, lit(0))
