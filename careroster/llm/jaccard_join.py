"""Exact similarity self-join of documents on the Jaccard index of their word shingles.

1. Group documents with the same shingle set into an equivalence class with one representative.
2. Count corpus frequencies for a hash-based sample of a third of the shingles. A set with more
   unique sampled shingles than the threshold allows cannot have a match. This prunes most sets.
3. Sort the shared shingles of each remaining set by ascending frequency. Two similar sets then
   share a token in their prefixes (prefix filtering), and boilerplate sorts last.
4. Group sets that share a prefix token into blocks (`collisions`), where a skipping index finds
   and verifies the similar pairs (`set_index`).

No step introduces false negatives.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from careroster.llm.collisions import BLOCK_TOKENS, CandidateMatcher
from careroster.llm.documents import (
    integer_divide,
    find_duplicate_keys,
    row_key,
    select_rows_by_key,
)
from careroster.llm.set_index import SkippingIndex, reach
from careroster.llm.staging import Scratch, stored
from careroster.llm.words import Words, set_digests, shingle_sets, text_shingles
from careroster.llm.workers import map_text_batches, make_struct_array

_SAMPLE_HASH_THRESHOLD = -(2**63) // 3


class SimilarPairs(NamedTuple):
    """All similar pairs of classes, where a class is the documents with the same shingle set.

    Attributes:
        members: Each document's `doc_id`, `n_shingles` and `class_id`, the minimum ID in its class.
        pairs: Each similar pair of classes as `class_id` <= `other_id`, with its `jaccard` index.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Return each row's `doc_id`, `n_shingles`, `component_id`, `component_size`, `kept` and `row` key.

    A document's shingles are its distinct sequences of `words` consecutive words, with A-Z
    lowercased. A shorter text is one shingle; a null or blank text has none and matches nothing.
    Two documents match if their Jaccard index is at least `percent` (inclusive). `component_id` is
    the component's minimum `doc_id`, and `kept` flags that document; a null ID is used only if
    there is no other. Identical rows get the same result. Other columns are ignored.
    """
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        members, classes, matcher = _prepare_candidates(
            scratch, docs, words, percent, block_tokens
        )
        class_roots = classes.join(matcher.groups(), "set_id", "left")
        class_roots = scratch.table(
            "rooted", class_roots.withColumn("root", coalesce("root", "set_id"))
        )
        components = class_roots.groupBy("root").agg(
            F.min("class_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
            F.min("row").alias("first_row"),
        )
        by_digest = class_roots.select("digest", "root").join(
            scratch.table("sums", components), "root"
        )
        groups = members.join(by_digest, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("component_size", lit(1)).alias("component_size"),
            (coalesce("first_row", "row") == col("row")).alias("kept"),
            "row",
        )
        return stored("near-duplicates", groups)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document per `near_duplicate_groups` component, preserving all columns."""
    deduplicated = near_duplicate_groups(docs, words, percent).where("kept")
    return select_rows_by_key(
        docs, deduplicated.select("row", lit(1).alias("copies")).distinct(), row_key()
    )


def similar_pairs(
    docs: DataFrame, words: int = 5, percent: int = 80, block_tokens: int = BLOCK_TOKENS
) -> SimilarPairs:
    """Return all pairs that match under the rules of `near_duplicate_groups`.

    The output can be very large when a document has many near duplicates.
    """
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        members, classes, matcher = _prepare_candidates(
            scratch, docs, words, percent, block_tokens
        )
        class_lookup = classes.select("set_id", "class_id", "size")
        union_size = col("size") + col("other_size") - col("overlap")
        pairs = (
            matcher.pairs()
            .join(class_lookup, "set_id")
            .join(class_lookup.toDF("other", "other_id", "other_size"), "other")
            .select(
                least("class_id", "other_id").alias("class_id"),
                greatest("class_id", "other_id").alias("other_id"),
                (col("overlap") / union_size).alias("jaccard"),
            )
        )
        members = members.join(
            classes.select("digest", "class_id"), "digest", "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("class_id", "doc_id").alias("class_id"),
        )
        return SimilarPairs(
            stored("class-members", members), stored("similar-pairs", pairs)
        )


def _prepare_candidates(
    scratch: Scratch, docs: DataFrame, words: int, percent: int, block_tokens: int
) -> tuple[DataFrame, DataFrame, CandidateMatcher]:
    """Return the documents, their classes, and a matcher over the candidate classes."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("A shingle needs a word, and percent must be from 1 to 100.")
    spark = docs.sparkSession
    summary = map_text_batches(
        spark,
        partial(_summarize_shingle_sets, words=words),
        "digest binary, size long, sample array<long>",
    )
    summaries = docs.select("doc_id", row_key().alias("row"), summary.alias("set"))
    members = scratch.table("members", summaries.select("doc_id", "row", "set.*"))
    classes = (
        members.where(col("size") > 0)
        .groupBy("digest", "size", F.size("sample").alias("sampled"))
        .agg(
            F.min("doc_id").alias("class_id"),
            F.min("row").alias("row"),
            count("*").alias("copies"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    classes = scratch.table("classes", classes)

    shingles = map_text_batches(
        spark, partial(text_shingles, width=words), "array<long>"
    )
    candidates = scratch.table(
        "hopeful", _find_candidate_sets(scratch, members, classes, percent)
    )
    # Never broadcast the candidates: they grow with the corpus, and compression understates their size.
    texts = docs.select(row_key().alias("row"), "text").join(
        candidates.hint("merge"), "row"
    )
    texts = texts.dropDuplicates(["row"])
    sets = scratch.table("shingles", texts.select("set_id", shingles.alias("shingles")))
    sets = scratch.table(
        "ordered", _order_tokens_by_frequency(scratch, sets, classes, percent)
    )
    blocking_keys = _prefix_tokens(sets, percent)
    return (
        members,
        classes,
        CandidateMatcher(
            scratch, sets, blocking_keys, SkippingIndex, percent, block_tokens
        ),
    )


def _summarize_shingle_sets(texts: pa.Array, words: int) -> pa.Array:
    sets = shingle_sets(Words(texts).hashes(), words)
    sample = sets.where(sets.values < _SAMPLE_HASH_THRESHOLD)
    return make_struct_array(
        digest=set_digests(sets), size=sets.lengths, sample=sample.to_arrow()
    )


def _can_reach_threshold(max_overlap: Column, percent: int) -> Column:
    return 100 * max_overlap.cast("long") >= percent * col("size")


def _find_candidate_sets(
    scratch: Scratch, members: DataFrame, classes: DataFrame, percent: int
) -> DataFrame:
    """Return the `set_id` and `row` of the classes not pruned by the sampled shingle counts."""
    # A hash collision sums the rows' shared shingle counts, which can only add candidates.
    row_hash = xxhash64("row").alias("tag")
    sampled = members.select(row_hash, "sample").select(
        "tag", explode("sample").alias("key")
    )
    duplicate_keys = scratch.table(
        "repeated", find_duplicate_keys(sampled).select("key")
    )
    shared_counts = (
        sampled.join(duplicate_keys, "key")
        .groupBy("tag")
        .agg(count("*").alias("shared"))
    )
    unique_count = col("sampled") - coalesce("shared", lit(0))
    class_stats = classes.select("*", row_hash).join(shared_counts, "tag", "left")
    return class_stats.where(
        _can_reach_threshold(col("size") - unique_count, percent)
    ).select("set_id", "row")


def _order_tokens_by_frequency(
    scratch: Scratch, sets: DataFrame, classes: DataFrame, percent: int
) -> DataFrame:
    """Return the sets with enough shared shingles, listed as `tokens` in global frequency order."""
    postings = sets.select("set_id", explode("shingles").alias("key"))
    ordered = (
        postings.join(
            scratch.table("frequencies", find_duplicate_keys(postings)), "key"
        )
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("count", "key")))["key"].alias("tokens"),
            count("*").alias("held"),
            F.sum("count").alias("all_overlaps"),
        )
    )
    centrality = (col("all_overlaps") / sqrt("size")).alias("centrality")
    with_sizes = ordered.join(classes.select("set_id", "size"), "set_id")
    candidates = with_sizes.where(_can_reach_threshold(col("held"), percent))
    return candidates.select("set_id", "size", "held", "tokens", centrality)


def _prefix_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix tokens; the remaining suffix is too short to reach the threshold."""
    size, shared_count = col("size"), col("held")
    prefix_length = (shared_count - integer_divide(size * percent + 99, 100) + 1).cast(
        "int"
    )
    prefix = posexplode(F.slice("tokens", lit(1), prefix_length)).alias(
        "position", "key"
    )
    max_match_size = integer_divide(
        reach(size, shared_count - col("position"), percent), percent
    ).alias("reach")
    exploded = sets.select("set_id", "size", "held", "centrality", prefix)
    return exploded.select("set_id", "size", "key", "centrality", max_match_size)
