"""Tests for toxicity scoring and filtering, using made-up insults."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from careroster.llm.block_max import BlockMaxIndex
from careroster.llm.lists import RaggedArray
from careroster.llm.queries import toxicity_scores
from careroster.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tests.llm.corpus import documents, random_words, with_clashing_columns

INSULTS = ["grobnak", "Zorkish!", "vlump,"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_message(seed, is_toxic):
    insults = [INSULTS[seed % 3], INSULTS[seed // 3 % 3]] if is_toxic else []
    return " ".join(random_words(seed, 20 + seed % 50, vocabulary=200) + insults)


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, make_message(n, n % 5 == 0)) for n in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (None, "grobnak"),
        *((n, "hot copy") for n in range(500, 700)),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (n, 1) for n in range(500, 700)
    ]
    labels += [(None, 1), (1, None), (0, 0), (9999, 1)]
    return with_clashing_columns(documents(spark, rows)), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_block_max_index_returns_exact_top_k_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.05).astype(
        float
    )
    dense = dense[np.lexsort(dense.T)]
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(
        RaggedArray.grouped(terms, rows, 3000), dense[rows, terms], 40
    )
    scored_blocks = []
    score_blocks = index._score_blocks
    num_candidate_blocks = 0

    def score_blocks_spy(blocks, *args):
        scored_blocks.extend(blocks)
        return score_blocks(blocks, *args)

    monkeypatch.setattr(index, "_score_blocks", score_blocks_spy)
    for query in dense[::37]:
        scores = dense @ query
        expected_ids = [
            row_id
            for row_id in np.argsort(-scores, kind="stable")[:5]
            if scores[row_id]
        ]
        actual_ids, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 5
        )
        assert (
            actual_ids.tolist() == expected_ids
            and actual_scores.tolist() == scores[expected_ids].tolist()
        )
        num_candidate_blocks += len(set(np.flatnonzero(scores) // 32))
    assert len(scored_blocks) < 0.6 * num_candidate_blocks


def test_scores_unseen_texts_and_returns_nearest_neighbors(model):
    toxic, inflected, clean, near_duplicate = model.judge(
        pa.array(
            [
                make_message(1000, True),
                "you GROBNAKS… zorkishly",
                make_message(1001, False),
                "hot tea",
            ]
        )
    )
    assert min(toxic[0], inflected[0]) > 0.9 and max(clean[0], near_duplicate[0]) < 0.1
    assert all(
        doc_id % 5 == 0 and cosine > 0.9 and toxic_fraction == 1
        for doc_id, cosine, toxic_fraction in toxic[1]
    )


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    toxic_suffix_text = "calm " * 200_000 + "grobnak zorkish " * 50
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, "hello"),
        (4, toxic_suffix_text),
        (4, toxic_suffix_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    scores = [
        (row.doc_id, row.score) for row in with_toxicity(docs_df, model).collect()
    ]
    assert len(scores) == 6
    assert all(
        (score > 0.7) == (doc_id == 4) and 0 < score < 1 for doc_id, score in scores
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {1, 2, 3, None}


def test_training_sample_respects_max_examples(training):
    assert 30 < fit_toxicity(*training, max_examples=90).examples.sum() <= 90


def test_empty_or_single_class_labels_give_constant_score(spark, training):
    empty_df = documents(spark, [])
    texts = pa.array(["", "grobnak"])
    empty_model = fit_toxicity(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert (
        empty_model.judge(texts) == [(0.5, [])] * 2
        and with_toxicity(empty_df, empty_model).collect() == []
    )
    single_class_model = fit_toxicity(training[0], training[1].where("toxic = 0"))
    assert all(score < 0.01 for score, _ in single_class_model.judge(texts))


def test_scores_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    predictions = (
        toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(predictions) == labels_df.where(is_held_out).count()
    assert np.mean([row.predicted for row in predictions if row.toxic]) > 0.75
    assert np.mean([row.predicted for row in predictions if not row.toxic]) < 0.02
    assert np.mean([(row.score - row.toxic) ** 2 for row in predictions]) < 0.04
