"""Remove duplicate paragraphs and passages within documents using MinHash LSH.

Paragraphs (lines) are hashed into MinHash bands tuned for a target recall. Candidate pairs are
verified by exact Jaccard similarity, matches are grouped into connected components, and only the
first paragraph of each component is kept.

Paragraph matching misses passages that are embedded in another paragraph or span several short
ones. A second pass therefore searches the remaining text with sliding windows: each window has one
MinHash, and colliding windows are verified by equality.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from careroster.llm.collisions import BLOCK_TOKENS, CandidateMatcher
from careroster.llm.documents import (
    integer_divide,
    find_duplicate_keys,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from careroster.llm.lists import RaggedArray, concat_ranges
from careroster.llm.minhash import Banding, window_min_hashes
from careroster.llm.set_index import SetBlock
from careroster.llm.staging import Scratch, stored
from careroster.llm.words import Words, rolling_hashes, set_digests, shingle_sets
from careroster.llm.workers import (
    to_arrow_data_type,
    map_text_batches,
    make_struct_array,
)
from careroster.operators.frames import union_all

_SKETCH_SCHEMA = (
    "anchors array<long>, paragraphs array<struct<"
    "first: long, words: long, digest: binary, size: long, bands: array<long>>>"
)
_CLEANED_SCHEMA = "text string, removed_words long, removed_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication. Words are compared after ASCII lowercasing.

    Attributes:
        min_words: Minimum length of a paragraph or passage eligible for removal.
        shingle_words, percent: Paragraphs are near-duplicates if the Jaccard similarity of their
            shingles, each `shingle_words` words long, is at least `percent`.
        recall: Probability that two paragraphs with similarity exactly `percent` collide. It
            increases with similarity, and exact duplicates are always found.
        block_tokens: Approximate number of shingles a task verifies at a time.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    block_tokens: int = BLOCK_TOKENS


def remove_repeated_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages from `text` and add `removed_words` and `removed_spans`.

    The copy in the document with the lowest `doc_id` is kept; if that document repeats a paragraph,
    the first occurrence is kept. Spans are code point offsets into the original text, `end`
    exclusive, aligned to word boundaries. No rows are dropped, even if all their text is removed.
    Null text becomes an empty string. Rows with the same id and text are treated as one document
    and get the same result. Other columns pass through.
    """
    spark = docs.sparkSession
    with Scratch(spark, "substring-dedup") as scratch:
        spans = stored("repeats", _find_duplicate_spans(scratch, docs, rules))
    row_col, firsts_col, counts_col = (
        unique_column_name(docs, name) for name in spans.columns
    )
    docs_with_spans = docs.withColumn(row_col, row_key()).join(
        spans.toDF(row_col, firsts_col, counts_col), row_col, "left"
    )
    remove_spans = partial(_remove_spans, row_type=to_arrow_data_type(_CLEANED_SCHEMA))
    cleaned = with_struct_fields(
        docs_with_spans,
        map_text_batches(spark, remove_spans, _CLEANED_SCHEMA, firsts_col, counts_col),
    )
    return cleaned.drop(row_col, firsts_col, counts_col)


def _find_duplicate_spans(
    scratch: Scratch, docs: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return duplicate spans per `row` as start word indices (`firsts`) and word `counts`."""
    banding = Banding.tuned(rules.percent / 100, rules.recall)
    sketch = map_text_batches(
        scratch.spark,
        partial(_compute_sketches, rules=rules, banding=banding),
        _SKETCH_SCHEMA,
    )
    sketches = docs.select(row_key().alias("row"), sketch.alias("sketch")).select(
        "row", "sketch.*"
    )
    sketches = scratch.table("sketches", sketches)

    location = struct("row", "first", "words").alias("place")
    paragraphs = sketches.select("row", inline("paragraphs")).select("*", location)
    distinct_paragraphs = paragraphs.groupBy("digest", "size", "bands").agg(
        F.min("place").alias("place")
    )
    distinct_paragraphs = distinct_paragraphs.withColumn(
        "set_id", monotonically_increasing_id()
    )
    distinct_paragraphs = scratch.table("paragraphs", distinct_paragraphs)
    band_keys, candidate_paragraphs = _find_band_collisions(
        scratch, distinct_paragraphs, rules
    )

    candidate_docs = _find_candidate_texts(
        scratch, docs, sketches, candidate_paragraphs
    )
    sets = scratch.table("sets", _paragraph_shingle_sets(candidate_docs, rules))
    components = CandidateMatcher(
        scratch, sets, band_keys, SetBlock, rules.percent, rules.block_tokens
    ).groups()
    clustered = distinct_paragraphs.join(components, "set_id", "left")
    canonical = clustered.groupBy(coalesce("root", "set_id")).agg(
        F.min("place").alias("place")
    )
    duplicate_paragraphs = paragraphs.join(canonical, "place", "left_anti").select(
        "row", "first", "words"
    )
    duplicate_paragraphs = scratch.table("removed", duplicate_paragraphs)
    return _group_spans_by_row(
        union_all(
            [
                duplicate_paragraphs,
                _find_duplicate_windows(
                    scratch, candidate_docs, duplicate_paragraphs, rules
                ),
            ]
        )
    )


def _find_band_collisions(
    scratch: Scratch, distinct_paragraphs: DataFrame, rules: PassageDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the band keys shared by multiple distinct paragraphs, and those paragraphs."""
    bands = distinct_paragraphs.select("set_id", explode("bands").alias("key"))
    shared_bands = bands.join(
        scratch.table("buckets", find_duplicate_keys(bands)), "key"
    )
    shared_bands = shared_bands.groupBy("set_id").agg(
        collect_list("key").alias("keys"), F.sum("count").alias("centrality")
    )
    candidate_paragraphs = shared_bands.join(
        distinct_paragraphs.select("set_id", "size", "place"), "set_id"
    )
    candidate_paragraphs = scratch.table("colliding", candidate_paragraphs)
    max_match_size = integer_divide(100 * col("size"), rules.percent).alias("reach")
    band_keys = candidate_paragraphs.select(
        "set_id", "size", "centrality", max_match_size, explode("keys").alias("key")
    )
    return band_keys, candidate_paragraphs


def _find_candidate_texts(
    scratch: Scratch,
    docs: DataFrame,
    sketches: DataFrame,
    candidate_paragraphs: DataFrame,
) -> DataFrame:
    """Return the texts to verify, with their colliding paragraphs and window MinHashes."""
    anchors = sketches.select("row", explode("anchors").alias("key"))
    anchors = anchors.join(
        scratch.table("anchors", find_duplicate_keys(anchors).select("key")), "key"
    )
    paragraph = struct("set_id", "place.first", "place.words").alias("paragraph")
    collisions = union_all(
        [anchors, candidate_paragraphs.select("place.row", paragraph)]
    ).repartition("row")
    collisions = collisions.groupBy("row").agg(
        collect_set("key").alias("anchors"),
        collect_list("paragraph").alias("paragraphs"),
    )
    texts = docs.select(row_key().alias("row"), "text").join(
        scratch.table("clues", collisions), "row"
    )
    return scratch.table("suspects", texts.dropDuplicates(["row"]))


def _paragraph_shingle_sets(
    candidate_docs: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    shingles = map_text_batches(
        candidate_docs.sparkSession,
        partial(_span_shingle_sets, width=rules.shingle_words),
        "array<array<long>>",
        "paragraphs.first",
        "paragraphs.words",
    )
    sets_by_doc = candidate_docs.where(F.size("paragraphs") > 0).select(
        "paragraphs.set_id", shingles.alias("tokens")
    )
    size = F.size("tokens").cast("long")
    sets = sets_by_doc.select(inline(arrays_zip("set_id", "tokens")))
    return sets.withColumns({"size": size, "held": size})


def _find_duplicate_windows(
    scratch: Scratch,
    candidate_docs: DataFrame,
    duplicate_paragraphs: DataFrame,
    rules: PassageDedupConfig,
) -> DataFrame:
    """Return windows that also occur in an earlier document, unless within removed paragraphs."""
    windows = map_text_batches(
        scratch.spark,
        partial(_colliding_windows, window=rules.min_words),
        "array<struct<key: long, first: long>>",
        *("anchors", "firsts", "counts"),
    )
    texts = candidate_docs.where(F.size("anchors") > 0).join(
        _group_spans_by_row(duplicate_paragraphs), "row", "left"
    )
    windows_by_doc = scratch.table(
        "windows", texts.select("row", windows.alias("windows"))
    )
    windows = windows_by_doc.select("row", inline("windows"))
    first_occurrences = scratch.table(
        "holders", find_duplicate_keys(windows, F.min("row").alias("holder"))
    )
    duplicates = windows.join(first_occurrences, "key").where(
        col("row") != col("holder")
    )
    return duplicates.select(
        "row", "first", lit(rules.min_words).cast("long").alias("words")
    )


def _group_spans_by_row(spans: DataFrame) -> DataFrame:
    distinct_spans = collect_set(struct("first", "words")).alias("cuts")
    return (
        spans.repartition("row")
        .groupBy("row")
        .agg(distinct_spans)
        .select(
            "row", col("cuts.first").alias("firsts"), col("cuts.words").alias("counts")
        )
    )


def _compute_sketches(
    texts: pa.Array, rules: PassageDedupConfig, banding: Banding
) -> pa.Array:
    words = Words(texts)
    hashes = words.hashes()
    lines = RaggedArray(hashes.values, words.line_offsets())
    eligible_lines = np.flatnonzero(lines.lengths >= rules.min_words)
    sets = shingle_sets(lines.take(eligible_lines), rules.shingle_words)
    starts = lines.offsets[eligible_lines]
    starts_by_text = RaggedArray(starts, np.searchsorted(starts, words.offsets))
    paragraphs = make_struct_array(
        first=starts - words.offsets[starts_by_text.owners],
        words=lines.lengths[eligible_lines],
        digest=set_digests(sets),
        size=sets.lengths,
        bands=banding.keys(sets).to_arrow(),
    )
    anchors = window_min_hashes(hashes, rules.min_words)[0].distinct()
    return make_struct_array(
        anchors=anchors.to_arrow(), paragraphs=starts_by_text.to_arrow(paragraphs)
    )


def _word_indices(words: Words, firsts: pa.Array, counts: pa.Array) -> RaggedArray:
    """Expand per-text spans into the batch-level word indices of each span."""
    firsts = RaggedArray.from_arrow(firsts)
    counts = RaggedArray.from_arrow(counts).values
    return RaggedArray.of_lengths(
        concat_ranges(firsts.values + words.offsets[firsts.owners], counts), counts
    )


def _span_mask(words: Words, firsts: pa.Array, counts: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words covered by their text's spans. Spans may overlap."""
    firsts = RaggedArray.from_arrow(firsts)
    starts = firsts.values + words.offsets[firsts.owners]
    num_bins = len(words.starts) + 1
    stops = starts + RaggedArray.from_arrow(counts).values
    coverage = np.cumsum(
        np.bincount(starts, minlength=num_bins) - np.bincount(stops, minlength=num_bins)
    )
    return coverage[:-1] > 0


def _span_shingle_sets(
    texts: pa.Array, firsts: pa.Array, counts: pa.Array, width: int
) -> pa.Array:
    words = Words(texts)
    indices = _word_indices(words, firsts, counts)
    sets = shingle_sets(
        RaggedArray(words.hashes().values[indices.values], indices.offsets), width
    )
    return RaggedArray.from_arrow(firsts).to_arrow(sets.to_arrow())


def _colliding_windows(
    texts: pa.Array, anchors: pa.Array, firsts: pa.Array, counts: pa.Array, window: int
) -> pa.Array:
    words = Words(texts)
    hashes = words.hashes()
    min_hashes, starts = window_min_hashes(hashes, window)
    has_collision = pc.is_in(min_hashes.values, anchors.flatten()).to_numpy(
        zero_copy_only=False
    )
    retained_cumsum = np.concatenate(
        [[0], np.cumsum(~_span_mask(words, firsts, counts))]
    )
    is_candidate = has_collision & (
        retained_cumsum[starts + window] > retained_cumsum[starts]
    )
    candidate_starts = RaggedArray(starts, min_hashes.offsets).where(is_candidate)
    keys = rolling_hashes(hashes.values, candidate_starts.values, window)
    return candidate_starts.to_arrow(
        make_struct_array(
            key=keys,
            first=candidate_starts.values - words.offsets[candidate_starts.owners],
        )
    )


def _remove_spans(
    texts: pa.Array, firsts: pa.Array, counts: pa.Array, row_type: pa.DataType
) -> pa.Array:
    words = Words(texts)
    removal_mask = RaggedArray(_span_mask(words, firsts, counts), words.offsets)
    results = []
    for text_idx, content in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        boundaries = np.flatnonzero(
            np.diff(removal_mask[text_idx], prepend=False, append=False)
        )
        boundaries += words.offsets[text_idx]
        starts = words.starts[boundaries[::2]] - words.text_starts[text_idx]
        stops = words.stops[boundaries[1::2] - 1] - words.text_starts[text_idx]
        retained_parts = []
        spans = []
        byte_offset = 0
        char_offset = 0
        for start, stop in zip(starts.tolist(), stops.tolist()):
            retained_parts.append(content[byte_offset:start].decode())
            char_start = char_offset + len(retained_parts[-1])
            byte_offset = stop
            char_offset = char_start + len(content[start:stop].decode())
            spans.append((char_start, char_offset))
        text = "".join([*retained_parts, content[byte_offset:].decode()])
        results.append((text, np.count_nonzero(removal_mask[text_idx]), spans))
    return pa.array(results, row_type)
