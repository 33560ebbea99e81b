"""Query entry points that run each operator, given a Spark session and a folder of input tables.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`), `labels` (`doc_id`, `toxic`) and
`embeddings` (`vec_id`, `embedding`). The results are compact reports: large outputs are reduced to
checksums, and model-based operators flag the fold that was held out from training.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from careroster.llm.documents import text_or_empty
from careroster.llm.exact_dedup import DuplicateIndex
from careroster.llm.jaccard_join import near_duplicate_groups
from careroster.llm.language_id import fit_languages, with_language
from careroster.llm.mixing import mix_sources
from careroster.llm.packing import pack_pieces
from careroster.llm.pii import with_personal_data
from careroster.llm.sharding import shard_by_bytes
from careroster.llm.substring_dedup import remove_repeated_passages
from careroster.llm.tokens import tokenize_documents
from careroster.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    with_toxicity,
)
from careroster.llm.vector_search import quantize_embeddings, top_inner_products
from careroster.sources.tables import InputFolder
from careroster.workspace import resolve_output_folder

SEQUENCE_TOKENS = 2048
SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "word_bpe_49k.json"
COUNTED_KINDS = ("email", "ip", "card", "phone")


def build_packing_plan(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME
    pieces_df = tokenize_documents(docs_df, tokenizer_path, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def train_toxicity_model(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out one of three folds of the labels."""
    return fit_toxicity(docs_df, labels_df.where(~_in_fold(1, of=3)))


def pack_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, aiming to minimize the sequence count."""
    return build_packing_plan(_read_documents(spark, input_dir))


def dedup_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        _read_documents(spark, input_dir).select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 10 inner products for every vector whose ID is a multiple of 100."""
    vectors_df = quantize_embeddings(InputFolder(spark, input_dir)["embeddings"])
    return top_inner_products(
        vectors_df.where(col("vec_id") % 100 == 0), vectors_df, 10
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's email, IP, card and phone matches, and list all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    return with_personal_data(
        _read_documents(spark, input_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the word count sampled from each document, with source weights cycling 1, 2, 3."""
    mix = mix_sources(_read_documents(spark, input_dir), SOURCE_WEIGHTS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report, for each document, which member of its exact-duplicate group is retained."""
    state_dir = resolve_output_folder(spark, "exact-duplicates")
    index = DuplicateIndex(
        spark, f"{str(input_dir).rstrip('/')}/documents.parquet", state_dir
    )
    return index.catch_up().verdicts().drop("row")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    tables = InputFolder(spark, input_dir)
    docs_df = tables["documents"].select("doc_id", "text")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = with_toxicity(docs_df, train_toxicity_model(docs_df, tables["labels"]))
    return scored_df.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three of four folds."""
    docs_df = _read_documents(spark, input_dir)
    is_held_out = _in_fold(2, of=4)
    predictions_df = with_language(
        docs_df.select("doc_id", "text"), fit_languages(docs_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partition all documents into 40 shards of nearly equal byte size."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs_df = _read_documents(spark, input_dir).select("doc_id", "text", checksum)
    return shard_by_bytes(docs_df, SHARDS).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_groups(_read_documents(spark, input_dir)).drop("row")


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return InputFolder(spark, input_dir)["documents"]


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. A null ID is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
