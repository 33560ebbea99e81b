import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from careroster.llm.language_id import fit_languages, with_language
from careroster.llm.queries import document_languages
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import to_multiset

# Synthetic languages. Language "aa" uses two scripts, Latin and Cyrillic.
SYLLABLES = [("aa", "ka lo mi tu"), ("aa", "да не ры шу"), ("bb", "sch ein ung ber")]


def make_sentence(seed, variant_index, words=40):
    rng = random.Random(seed)
    syllables = SYLLABLES[variant_index][1].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_sentence(n, n % 3, 5 + n % 60), SYLLABLES[n % 3][0])
        for n in range(300)
    ]
    rows += [
        (None, None, "cc"),
        (1, "123", "cc"),
        (2, "unlabelled", None),
        *[rows[0]] * 150,
    ]
    return fit_languages(with_clashing_columns(documents(spark, rows, "lang")), 2, 150)


def test_fits_one_centroid_per_language_script(model):
    assert model.languages.tolist()[:3] == ["aa", "aa", "bb"]
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    for seed in range(1000, 1030):
        language, score, margin, rejected = model.predict(make_sentence(seed, seed % 3))
        assert (language, rejected) == (SYLLABLES[seed % 3][0], False)
        assert score > 0.85 and margin > 0.5


def test_rejects_unknown_language_but_returns_nearest_label(model):
    language, score, _, rejected = model.predict(
        "this is written in some other tongue entirely"
    )
    assert language in ("aa", "bb") and score < 0.3 and rejected


def test_predicts_language_for_edge_case_rows(spark, model):
    long_text = make_sentence(1, 2, 100_000).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... ½ 😀"),
        (None, "kalo"),
        (4, long_text),
        (4, long_text),
    ]
    predictions = with_language(with_clashing_columns(documents(spark, rows)), model)
    assert to_multiset(
        predictions.select("doc_id", "lang_pred", col("score") > 0)
    ) == to_multiset(
        [
            *((n, "und", False) for n in (1, 2, 3)),
            (None, "aa", True),
            *[(4, "bb", True)] * 2,
        ]
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang")
    model = fit_languages(empty_df)
    assert model.predict("words") == ("und", 0, 0, True)
    assert with_language(empty_df, model).collect() == []


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    masked_df = docs.withColumn(
        "lang", when(is_held_out, "secret").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = document_languages(spark, str(tmp_path)).where("held_out")
    predictions = predictions.join(docs, "doc_id").collect()
    assert len(predictions) == docs.where(is_held_out).count()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    assert np.mean([row.rejected for row in predictions]) < 0.05
