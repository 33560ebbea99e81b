"""End-to-end tests for the corpus pipeline. The toxic term used here is made up."""

from collections import Counter

import pytest

import corpus_pipeline
from careroster.sources.storage import StoredTable
from tests.llm.corpus import (
    documents,
    replace_words,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import to_multiset

CLEAN_DOCS = [
    (n, " ".join(random_words(n, 80, vocabulary=300)), f"s{n % 3}") for n in range(150)
]
TOXIC_DOCS = [
    (n, " ".join([*random_words(n, 60, 300), "grobnak grobnak"]), "s0")
    for n in range(200, 240)
]
EXACT_DUPLICATES = [
    (300, CLEAN_DOCS[0][1].replace(" ", "\t"), "s1"),
    CLEAN_DOCS[1],
    (302, "", "s0"),
]
NEAR_DUPLICATES = [
    (400, " ".join(replace_words(split_words(CLEAN_DOCS[2][1]), 1, 1)), "s1")
]
EDGE_CASE_DOCS = [(301, None, None), (None, "no id", "s0"), (500, "z" * 50_000, "tiny")]


def write_input(spark, input_dir, rows, labels):
    docs = with_clashing_columns(documents(spark, rows, "source"))
    docs.write.parquet(f"{input_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{input_dir}/labels.parquet")
    return docs.columns


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    labels = [(n, 0) for n in range(100)] + [(n, 1) for n in range(200, 225)]
    columns = write_input(
        spark,
        tmp_path,
        CLEAN_DOCS + TOXIC_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES + EDGE_CASE_DOCS,
        labels,
    )
    plan_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    def read_output(stage):
        df = StoredTable(spark, f"{tmp_path}/out/{stage}").latest()
        assert df.columns == columns
        return to_multiset(df.select("doc_id", "text", "source"))

    assert read_output("toxicity") == to_multiset(
        CLEAN_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES + EDGE_CASE_DOCS
    )
    assert read_output("exact_dedup") == to_multiset(
        CLEAN_DOCS + NEAR_DUPLICATES + EDGE_CASE_DOCS
    )
    assert read_output("near_dedup") == to_multiset(CLEAN_DOCS + EDGE_CASE_DOCS)

    mixed_rows = list(read_output("mixing").elements())
    word_counts = Counter()
    for _, text, source in mixed_rows:
        word_counts[source] += len(split_words(text))
    assert word_counts == pytest.approx(
        {"s0": 2000, "s1": 4000, "s2": 6000, "tiny": 3}, abs=41
    )
    assert to_multiset(plan_df.where("piece = 0").select("doc_id")) == to_multiset(
        row[:1] for row in mixed_rows
    )

    stub_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    ) == to_multiset(plan_df)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_input(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
