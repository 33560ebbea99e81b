"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return whole documents with an unchanged schema. Null and empty texts pass the
toxicity filter, form a single exact-duplicate group, and contribute no words to the mix.
Duplicate rows are reduced to one, and an empty corpus produces an empty packing plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careroster.llm.exact_dedup import drop_exact_duplicates
from careroster.llm.jaccard_join import drop_near_duplicates
from careroster.llm.mixing import mix_sources, mixed_documents
from careroster.llm.queries import (
    SOURCE_WEIGHTS,
    build_packing_plan,
    train_toxicity_model,
)
from careroster.llm.toxicity import drop_toxic
from careroster.sources.storage import StoredTable
from careroster.sources.tables import InputFolder
from careroster.workspace import resolve_output_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest neighbors among the labeled examples in `sf_dir` are toxic."""
    tables = InputFolder(spark, sf_dir)
    return drop_toxic(docs, train_toxicity_model(tables["documents"], tables["labels"]))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mixed_documents(docs, mix_sources(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a plan that packs all documents, including repeats, into 2048-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is checkpointed as Parquet under `output` (default: the shared directory) and read
    back as the next stage's input. Rerunning with the same `output` skips completed stages.
    """
    output_dir = resolve_output_folder(spark, "corpus-pipeline", output)
    docs = InputFolder(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_dir}/{name}")
        docs = (
            table.latest()
            if table.parts()
            else table.write(stage(spark, docs, sf_dir), name)
        )
    return docs
