"""Exact deduplication as a stateful stream over a growing directory of Parquet files.

The state is keyed by text digest, stored in RocksDB and never expires. For each digest it holds
the ID to keep, the running count, and a locator (file and row) of the first text seen, called the
witness. A row that matches a known digest is compared with that text byte for byte, so a hash
collision never merges different texts. Duplicates are pre-aggregated in each task, both before the
state update and before the comparison.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    xxhash64,
)

from careroster.llm.documents import row_key, select_rows_by_key, text_or_empty
from careroster.llm.staging import Scratch, settings, stored
from careroster.operators.frames import BROADCAST_ROWS
from careroster.sources.storage import KeyedTable, StoredTable
from careroster.streaming.runner import StreamOptions, run_stream

_DOCUMENT_SCHEMA = "doc_id long, text string"
_RESULT_SCHEMA = (
    "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, "
    "row struct<id: long, content: long>"
)
# Matches runs of ASCII whitespace, except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every state partition preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class DuplicateIndex:
    """Incremental index of exact duplicates among the documents in a Parquet file or directory.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; null is treated as empty. Each group keeps the row with the smallest `doc_id`, even if it
    arrives later. A null `doc_id` is kept only if its group has no other ID, and exactly one of
    several identical rows is kept. Other columns are not read. Ingested files must stay in place.

    Args:
        input_path: The file or directory of documents.
        folder: Directory for the state and its tables. Reusing it resumes the stream.
        key_digits: Number of SHA-256 hex digits in the state key. Fewer digits shrink the state
            and make collisions more likely, but do not affect the results.
    """

    def __init__(
        self, spark: SparkSession, input_path: str, folder: str, key_digits: int = 32
    ):
        self._spark = spark
        self._arrivals = input_path.rstrip("/")
        self._folder = folder
        self._key = substring("text_sha256", 1, key_digits).alias("key")
        self._groups = KeyedTable(spark, f"{folder}/groups", ["key"])
        self._ledger = StoredTable(spark, f"{folder}/ledger")

    def catch_up(self, pace: StreamOptions = StreamOptions()) -> DuplicateIndex:
        """Ingest the files added since the last call."""
        parent, _, name = self._arrivals.rpartition("/")
        stream = (
            self._spark.readStream.schema(_DOCUMENT_SCHEMA)
            .options(maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d")
            .parquet(f"{_escape_glob(parent or '.')}/{{{_escape_glob(name)}}}")
        )
        # Both branches of the union reuse this exchange, so the texts are hashed only once.
        hashed = stream.select(
            _text_digest(_normalized_text()),
            "doc_id",
            row_key().alias("row"),
            _row_locator(),
        )
        hashed = hashed.repartition("locator")
        first_seen = F.min(struct("batch_time", "locator"))["locator"].alias("witness")
        timestamped = hashed.withColumn("batch_time", current_timestamp())
        state = timestamped.groupBy(self._key).agg(*_group_aggregates(), first_seen)
        changes = state.unionByName(
            hashed.select(self._key, "*"), allowMissingColumns=True
        )
        with settings(self._spark, _STATE_SETTINGS):
            run_stream(changes, self._folder, self._store_batch, pace)
        return self

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for every row ingested so far.

        The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and the `row` key.
        """
        if not self._ledger.parts():
            return self._spark.createDataFrame([], _RESULT_SCHEMA)
        rows = self._ledger.read()
        collision_keys = rows.where(col("variant").isNotNull()).select("key")
        by_variant = rows.join(collision_keys, "key", "left_semi").groupBy(
            "key", "variant"
        )
        groups = self._groups.read().join(collision_keys, "key", "left_anti")
        groups = groups.unionByName(
            by_variant.agg(*_group_aggregates()), allowMissingColumns=True
        )
        join_key = struct("key", "variant").alias("text")
        groups = stored(
            "text-groups", groups.select(join_key, "keep_id", "group_size", "keeper")
        )
        is_kept = (col("locator") == col("keeper.locator")).alias("kept")
        return (
            rows.select(join_key, "*")
            .join(groups, "text")
            .select("doc_id", "keep_id", "group_size", is_kept, "text_sha256", "row")
        )

    def _store_batch(self, changes: DataFrame, batch_label: str) -> None:
        with Scratch(self._spark, "dedup-batch") as scratch:
            changes = scratch.table("changes", changes)
            if batch_label in self._ledger.labels():
                return
            groups = changes.where(col("witness").isNotNull())
            rows = changes.where(col("witness").isNull()).select(
                "key", "text_sha256", "doc_id", "row", "locator"
            )
            first_seen = groups.where(col("group_size") > 1).select("key", "witness")
            candidates = rows.join(first_seen, "key").where(
                col("locator") != col("witness")
            )
            candidates = scratch.table("hits", candidates.select("locator", "witness"))
            variants = _find_text_variants(candidates, self._key, scratch)
            self._groups.upsert(
                groups.select("key", "keep_id", "group_size", "keeper"), batch_label
            )
            self._ledger.write(rows.join(variants, "locator", "left"), batch_label)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using the rules of `DuplicateIndex`, preserving all columns.

    The stream needs a file source, so the texts are first staged in the shared directory.
    """
    spark = docs.sparkSession
    with Scratch(spark, "exact-dedup") as scratch:
        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        index = DuplicateIndex(
            spark, scratch.write("arrivals", texts), scratch.new_path("index")
        )
        deduplicated = index.catch_up().verdicts().where("kept")
        keys_to_keep = stored(
            "distinct-texts", deduplicated.select("row", lit(1).alias("copies"))
        )
    return select_rows_by_key(docs, keys_to_keep, row_key())


def _normalized_text() -> Column:
    return regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def _text_digest(text: Column | str) -> Column:
    return sha2(text, 256).alias("text_sha256")


def _row_locator() -> Column:
    locator = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("index"),
    )
    return locator.alias("locator")


def _group_aggregates() -> list[Column]:
    return [
        F.min("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        F.min(struct("row", "locator")).alias("keeper"),
    ]


def _find_text_variants(
    candidates: DataFrame, key: Column, scratch: Scratch
) -> DataFrame:
    """Return the `locator` and text (`variant`) of each candidate that differs from its witness.

    A key's texts are all equal if and only if their min equals their max, so each task shuffles
    two texts per key regardless of the duplicate count. Candidates are joined to their witness
    only for keys where the two differ.
    """
    empty_result = candidates.select(
        "locator", lit(None).cast("string").alias("variant")
    ).where(lit(False))
    texts = _read_texts_by_locator(
        candidates.select(explode(array("locator", "witness")).alias("locator"))
    )
    if texts is None:
        return empty_result
    texts = texts.select("*", _text_digest("variant")).select(key, "locator", "variant")
    collision_flags = texts.groupBy("key").agg(
        (F.min("variant") != F.max("variant")).alias("differ")
    )
    collision_keys = scratch.table(
        "collided", collision_flags.where("differ").select("key")
    )
    if collision_keys.isEmpty():
        return empty_result
    texts = texts.join(collision_keys, "key", "left_semi").drop("key")
    texts = scratch.table("texts", texts).hint("merge")
    text_pairs = candidates.join(texts, "locator").join(
        texts.toDF("witness", "expected"), "witness"
    )
    return text_pairs.where(col("variant") != col("expected")).select(
        "locator", "variant"
    )


def _read_texts_by_locator(locators: DataFrame) -> DataFrame | None:
    """Return each `locator` with its normalized text as `variant`, or None if there are none.

    Only the referenced files are read. The join strategy is chosen by row count: locators compress
    so well that Spark's file size estimate would let it broadcast far too many of them.
    """
    counts_by_file = dict(locators.groupBy("locator.file").count().collect())
    if not counts_by_file:
        return None
    paths = map(_escape_glob, map(unquote, counts_by_file))
    documents = locators.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(*paths)
    # A hash collision only fetches an extra text, since the comparison joins on full locators.
    locator_hash = xxhash64("locator").alias("tag")
    join_strategy = (
        "broadcast" if sum(counts_by_file.values()) <= BROADCAST_ROWS else "merge"
    )
    hashes = locators.select(locator_hash).distinct().hint(join_strategy)
    matched = (
        documents.select(_row_locator(), "text")
        .select("*", locator_hash)
        .join(hashes, "tag", "left_semi")
    )
    return matched.select("locator", _normalized_text().alias("variant"))


def _escape_glob(path: str) -> str:
    """Escape the glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
