"""An exact edit-distance similarity join that avoids all-pairs comparison within a group.

Candidate pairs come from an equi-join on signatures that any two similar texts must share, and edit
distance is computed only for those candidates. Two kinds of signature are used:

* Segments (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). If a text is split into k + 1
  segments, k edits leave at least one intact, with a bounded shift in position. There are few per
  text, but many texts may share one, as with a common first name. Removing such a hot segment from
  two similar texts leaves remainders that are also similar, and these are segmented again.
* Deletions (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Similar
  texts become equal after deleting at most k characters from each. There are many per text, but
  only near-identical texts share one. They are the fallback when a second-level segment is hot too.

Each text generates about twenty segments, so texts are partitioned by key and segmented only in the
task that joins them. Only texts with hot keys are shuffled by segment across all tasks, in multiple
passes that each release their disk space before the next begins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    shiftrightunsigned,
    substr,
    when,
    xxhash64,
)

from careroster.functions.logic import any_of
from careroster.operators.frames import broadcast_if_few_rows, union_all
from careroster.operators.skew import find_hot_keys, mark_hot_keys
from careroster.staging import settings, stored

# Approximate segment frequency at which verifying all candidates costs more than using deletions.
HOT_SEGMENT_THRESHOLD = 128

# Deletion variants multiply with text length, while segments become more selective. Longer texts
# therefore always use segment signatures.
MAX_LENGTH_FOR_DELETIONS = 48

# Approximate number of texts whose segments one task holds in memory.
TASK_TEXTS = 100_000

# Segments that must be shuffled are processed in one pass per this many texts.
PASS_TEXTS = 500_000
MAX_PASSES = 8

# Lets a join on keys and signature use inputs that are partitioned by the keys alone.
_COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Bitmask with one bit set for each letter the text contains.
_LETTER_BITMASK_SQL = " | ".join(
    f"if(contains(text, '{letter}'), {1 << bit}, 0)"
    for bit, letter in enumerate(ascii_lowercase)
)


def similar_texts(
    texts: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    crowd: int = HOT_SEGMENT_THRESHOLD,
    store: Callable[[str, DataFrame], DataFrame] = stored,
) -> DataFrame:
    """Return `text`, `other_text` pairs with equal keys and edit `distance` up to `max_distance`.

    Both inputs must have the key columns and `text`, with no duplicates, and are read more than
    once. A segment is hot when it occurs in more than `crowd` texts of `others`. The result is
    computed eagerly and materialized with `store`.
    """
    spark = texts.sparkSession

    def segment_inputs(prepare: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
        inputs = ((texts, max_distance), (others, 0))
        return [
            _generate_segments(prepare(df), keys, max_distance, tolerance)
            for df, tolerance in inputs
        ]

    def find_hot_segments(name: str, index: DataFrame) -> tuple[DataFrame, int]:
        counts = (
            index.where(F.length("text") <= MAX_LENGTH_FOR_DELETIONS)
            .groupBy("signature")
            .count()
        )
        table = store(name, counts.where(col("count") > crowd))
        row_count = table.count()
        return broadcast_if_few_rows(table, row_count), row_count

    all_segments = segment_inputs(lambda df: df)
    hot_segments, hot_segment_count = find_hot_segments(
        "crowded_segments", all_segments[1]
    )

    def join_on_segments(sides: Sequence[DataFrame], join_hint: str) -> DataFrame:
        if hot_segment_count:
            sides = _filter_by_signatures(sides, hot_segments, "left_anti")
        return _verified(*sides, keys, max_distance, join_hint)

    hot_keys = find_hot_keys(
        texts if texts is others else union_all([texts, others]), keys
    )
    text_count = (
        others.count() if texts is others else max(texts.count(), others.count())
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), text_count // TASK_TEXTS
    )
    num_passes = max(1, min(math.ceil(text_count / PASS_TEXTS), MAX_PASSES))
    fits_in_task = col("count") <= TASK_TEXTS

    def filter_hot_keys(df: DataFrame) -> DataFrame:
        return mark_hot_keys(df, hot_keys, keys).where(isnotnull("_hot"))

    def repartition_non_hot_keys(df: DataFrame) -> DataFrame:
        if hot_keys is not None:
            df = mark_hot_keys(df, hot_keys, keys).where(isnull("_hot"))
        return df.repartition(num_partitions, *keys)

    def filter_hot_segments(sides: Sequence[DataFrame]) -> list[DataFrame]:
        sides = _filter_by_signatures(
            sides, hot_segments.where(fits_in_task), "left_semi"
        )
        return [df.withColumnRenamed("signature", "_crowd") for df in sides]

    def segment_remainders(sides: Sequence[DataFrame]) -> list[DataFrame]:
        inputs = zip(sides, (max_distance, 0))
        join_keys = [*keys, "_crowd"]
        return [
            _generate_segments(df, join_keys, max_distance, tolerance, "_rest")
            for df, tolerance in inputs
        ]

    def filter_for_pass(sides: Sequence[DataFrame], pass_index: int) -> list[DataFrame]:
        return [df.where(col("_slot") % num_passes == pass_index) for df in sides]

    pair_dfs, deletion_sides = [
        join_on_segments(segment_inputs(repartition_non_hot_keys), "shuffle_hash")
    ], []
    if hot_segment_count:
        hot_subsegments, hot_subsegment_count = find_hot_segments(
            "still_crowded", segment_remainders(filter_hot_segments(all_segments))[1]
        )
        oversized_segments = hot_segments.where(~fits_in_task)
        if not oversized_segments.isEmpty():
            sides = _filter_by_signatures(all_segments, oversized_segments, "left_semi")
            sides = [
                store("dense", df.select(*keys, "text").distinct()) for df in sides
            ]
            # The row count grows about 100x below, which adaptive query execution cannot predict.
            sides = [df.repartition(num_partitions, *keys, "text") for df in sides]
            deletion_sides = [_deletions(df, keys, max_distance) for df in sides]

    def generate_skewed_pairs(pass_index: int) -> Iterator[DataFrame]:
        if hot_keys is not None:
            yield join_on_segments(
                filter_for_pass(segment_inputs(filter_hot_keys), pass_index), "merge"
            )
        if hot_segment_count:
            sides, join_keys = filter_hot_segments(
                filter_for_pass(all_segments, pass_index)
            ), [*keys, "_crowd"]
            sides = segment_remainders(
                [df.repartition(num_partitions, "_crowd") for df in sides]
            )
            non_hot_sides = _filter_by_signatures(sides, hot_subsegments, "left_anti")
            yield _verified(
                *non_hot_sides, join_keys, max_distance, "shuffle_hash"
            ).drop("_crowd")
            if hot_subsegment_count:
                sides = _filter_by_signatures(sides, hot_subsegments, "left_semi")
                sides = [df.withColumnRenamed("signature", "_inner") for df in sides]
                sides = [
                    _deletions(df, [*join_keys, "_inner"], max_distance, "_rest")
                    for df in sides
                ]
                yield _verified(*sides, join_keys, max_distance, "merge").drop("_crowd")
        if deletion_sides:
            yield _verified(
                *filter_for_pass(deletion_sides, pass_index),
                keys,
                max_distance,
                "merge",
            )

    with settings(spark, _COPARTITION_JOIN_SETTINGS):
        if hot_keys is not None or hot_segment_count:
            pair_dfs += [
                store("spread", union_all(generate_skewed_pairs(i)))
                for i in range(num_passes)
            ]
        exact_matches = _intersect_texts(texts, others, [*keys, "text"])
        exact_matches = exact_matches.withColumns(
            {"other_text": col("text"), "distance": lit(0)}
        )
        return store(
            "similar_texts", union_all([exact_matches, union_all(pair_dfs).distinct()])
        )


def _intersect_texts(
    texts: DataFrame, others: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the texts that also occur in `others`. A self-join reduces to filtering out nulls."""
    if texts is others:
        return texts.where(~any_of(map(isnull, columns))).select(columns)
    return texts.join(others, columns, "left_semi").select(columns)


def _filter_by_signatures(
    sides: Sequence[DataFrame], signatures: DataFrame, join_type: str
) -> list[DataFrame]:
    return [df.join(signatures, "signature", join_type) for df in sides]


def _generate_segments(
    texts: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    tolerance: int,
    column: str = "text",
) -> DataFrame:
    """Generate the segments each value of `column` may share with a text within `tolerance` edits.

    `_rest` is the value with the segment removed. Rows with equal signatures have the same `_slot`.
    """
    text_length = F.length(column)
    length = col("length")
    segment = col("segment")
    min_length = greatest(text_length - tolerance, lit(0))
    length_diff = text_length - length
    # At least one intact segment has no more edits on either side than it has segments on that side.
    edits_before = least(segment, lit(tolerance))
    edits_after = least(max_distance - segment, lit(tolerance))
    start, end = (
        floor(i * length / (max_distance + 1)) for i in (segment, segment + 1)
    )
    shifted_start = start + col("shift")
    signature = xxhash64(
        *keys, length, segment, substr(column, shifted_start + 1, end - start)
    )
    remainder = overlay(
        column, lit(""), (shifted_start + 1).cast("int"), (end - start).cast("int")
    )
    slot = (length * (max_distance + 1) + segment).alias("_slot")
    return (
        texts.withColumn("length", _explode_range(min_length, text_length + tolerance))
        .withColumn("segment", _explode_range(lit(0), lit(max_distance)))
        .withColumn(
            "shift",
            _explode_range(
                greatest(-edits_before, length_diff - edits_after),
                least(edits_before, length_diff + edits_after),
            ),
        )
        .where((shifted_start >= 0) & (shifted_start + end - start <= text_length))
        .select(
            *keys, "text", signature.alias("signature"), remainder.alias("_rest"), slot
        )
    )


def _deletions(
    texts: DataFrame, keys: Sequence[str], max_distance: int, column: str = "text"
) -> DataFrame:
    """Generate signatures by deleting up to `max_distance` characters of `column`, left to right."""
    variants = texts.withColumns({"_rest": col(column), "_at": lit(1)})
    remainder, position = col("_rest"), col("_at")
    for _ in range(max_distance):
        # Deleting at the position past the end is a no-op.
        variants = variants.withColumn(
            "_at", _explode_range(position, F.length(remainder) + 1)
        )
        variants = variants.withColumn(
            "_rest", overlay(remainder, lit(""), position, 1)
        )
    variants = variants.select(
        *keys, "text", xxhash64(*keys, remainder).alias("signature")
    )
    return variants.withColumn("_slot", shiftrightunsigned("signature", 1))


def _verified(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    join_hint: str,
) -> DataFrame:
    """Return pairs of non-identical texts that share a signature and are within `max_distance`."""
    letter_mask = expr(_LETTER_BITMASK_SQL).alias("_own")
    left, right = (
        df.select(*keys, "text", "signature", letter_mask) for df in (left, right)
    )
    # Spark's size estimates ignore the row explosion from signatures and would allow a broadcast.
    others = right.withColumnsRenamed({"text": "other_text", "_own": "_theirs"}).hint(
        join_hint
    )
    candidates = left.join(others, ["signature", *keys])
    # Cheap prefilter for Levenshtein: each edit removes at most one letter and adds at most one.
    passes_prefilter = (
        bit_count(col("_own").bitwiseXOR(col("_theirs"))) <= 2 * max_distance
    )
    texts_differ = col("text") != col("other_text")
    distance = when(
        passes_prefilter & texts_differ, levenshtein("text", "other_text", max_distance)
    )
    pairs = candidates.select(*keys, "text", "other_text", distance.alias("distance"))
    return pairs.where("distance > 0")


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))
