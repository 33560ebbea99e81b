"""Nearest-centroid language identification with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each
language's examples are clustered with spherical k-means, so that prose, lists and other registers
each get a centroid. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if it is further from that centroid than the language's training texts
of similar length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    row_number,
)

from careroster.llm.documents import hash_fraction, with_struct_fields
from careroster.llm.lists import RaggedArray, is_run_start
from careroster.llm.workers import (
    to_arrow_data_type,
    document_frequencies,
    inverse_document_frequency,
    map_text_batches,
)
from careroster.operators.frames import inline_table

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
# Caps the size of the broadcast model at 256 MB.
MAX_CENTROIDS = 2048
CLUSTERING_STEPS = 8
EXAMPLES_PER_CENTROID = 20
# Reject a text below this fraction of the similarity that 99 percent of comparable examples reach.
REJECTION_SLACK = 0.9

_NUM_FEATURES = 2**FEATURE_BITS
_CHUNK_CODE_POINTS = 50_000
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CENTROID_SCHEMA = "lang string, centroid array<float>, limit array<double>"
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Attributes:
        idf: The IDF weight of each feature.
        centroids: Matrix with one L2-normalized column per centroid.
        languages: The language of each centroid.
        limits: Each centroid's rejection threshold: the slope and intercept of the minimum log
            cosine similarity as a function of the log of a text's distinct n-gram count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    limits: np.ndarray

    def predict(self, text: str) -> tuple[str, float, float, bool]:
        features, weights = _tfidf_vector(text, self.idf)
        if not len(features) or not len(self.languages):
            return UNDETERMINED, 0.0, 0.0, True
        similarities = np.minimum(weights @ self.centroids.take(features, axis=0), 1)
        nearest = similarities.argmax()
        language = self.languages[nearest]
        score = float(similarities[nearest])
        runner_up_score = float(
            similarities.max(where=self.languages != language, initial=0)
        )
        slope, intercept = self.limits[nearest]
        threshold = float(np.exp(intercept) * len(features) ** slope)
        return language, score, score - runner_up_score, score < threshold


def fit_languages(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null `lang` and at least one letter in `text`.

    IDF weights are computed over all such rows. Each language's centroids are fitted in a separate
    task, on at most `examples_per_language` distinct texts sampled deterministically by content.
    """
    valid_docs = labelled.select(
        col("lang").cast("string"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = _sample_per_language(
        valid_docs, examples_per_language, MAX_CENTROIDS // centroids_per_language
    )
    idf = inverse_document_frequency(
        *document_frequencies(valid_docs, _extract_features, _NUM_FEATURES)
    )
    idf, row_type = idf.astype(np.float32), to_arrow_data_type(_CENTROID_SCHEMA)

    def fit_language(examples: pa.Table) -> pa.Table:
        texts = examples.sort_by("draw")["text"].to_pylist()
        centroids, threshold = _fit_centroids(
            [_tfidf_vector(text, idf) for text in texts], centroids_per_language
        )
        rows = [
            (examples["lang"][0].as_py(), centroid, threshold) for centroid in centroids
        ]
        return pa.Table.from_struct_array(pa.array(rows, row_type))

    fitted = (
        sample.groupBy("lang")
        .applyInArrow(fit_language, _CENTROID_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    centroids = RaggedArray.from_arrow(fitted["centroid"]).values.reshape(
        -1, _NUM_FEATURES
    )
    thresholds = RaggedArray.from_arrow(fitted["limit"]).values.reshape(-1, 2)
    return LanguageModel(idf, centroids.T.copy(), fitted["lang"].to_numpy(), thresholds)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its cosine `score`, the `margin` over other languages, and `rejected`.

    A rejected text keeps its nearest language, so the caller can decide how to handle it. If a
    text is null or has no letters, or the model has no languages, the text is labelled `und` with
    score 0 and rejected. Ties go to the language that sorts first. Only `text` is read.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    row_type = to_arrow_data_type(_PREDICTION_SCHEMA)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(map(broadcast_model.value.predict, texts.to_pylist()), row_type)

    return with_struct_fields(
        docs, map_text_batches(docs.sparkSession, predict, _PREDICTION_SCHEMA)
    )


def _sample_per_language(
    docs: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language, dropping most before the shuffle."""
    counts = docs.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    languages = counts.limit(max_languages + 1).collect()
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages: use fewer centroids for each."
        )
    rates = [
        {"lang": row.lang, "rate": 1.2 * sample_size / max(row.texts, 1)}
        for row in languages
    ]
    rates = inline_table(docs.sparkSession, rates, "lang string, rate double")
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        docs.withColumn("draw", hash_fraction(lit("sample"), "text"))
        .join(broadcast(rates), "lang")
        .where(col("draw") < col("rate"))
        .distinct()
        .withColumn("rank", rank)
        .where(col("rank") <= sample_size)
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and the rest to a space."""
    code_points = np.arange(0x110000, dtype="<u4")
    return np.where(
        np.char.isalpha(code_points.view("<U1")), code_points, np.uint32(ord(" "))
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram features and their counts.

    The text is first normalized to lowercase letters with a single space around each word.
    """
    code_points = _build_letter_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    code_points = code_points[(code_points != ord(" ")) | is_run_start(code_points)]
    if len(code_points) == 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(code_points) > _CHUNK_CODE_POINTS:
        starts = range(0, len(code_points), _CHUNK_CODE_POINTS)
        counts = sum(
            np.bincount(_hash_ngrams(code_points[start:]), minlength=_NUM_FEATURES)
            for start in starts
        )
        return np.flatnonzero(counts), counts[counts > 0]
    features = np.sort(_hash_ngrams(code_points))
    run_offsets = np.flatnonzero(np.append(is_run_start(features), True))
    return (
        features[run_offsets[:-1]].astype(np.int64),
        run_offsets[1:] - run_offsets[:-1],
    )


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash the n-grams starting in the first `_CHUNK_CODE_POINTS` code points to feature indices."""
    code_points = code_points[: _CHUNK_CODE_POINTS + MAX_NGRAM_LENGTH]
    ngram_hashes = [code_points * _NGRAM_HASH_MULTIPLIER]
    for prefix_length in range(1, MAX_NGRAM_LENGTH):
        prefixes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            (prefixes ^ (prefixes >> 15) ^ code_points[prefix_length:])
            * _NGRAM_HASH_MULTIPLIER
        )
    return np.concatenate([hashes[:_CHUNK_CODE_POINTS] for hashes in ngram_hashes]) >> (
        32 - FEATURE_BITS
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.concatenate([_count_ngrams(text)[0] for text in texts.to_pylist()])


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / (np.sqrt(weights @ weights) or 1)


def _fit_centroids(
    vectors: list[tuple[np.ndarray, np.ndarray]], num_clusters: int
) -> tuple[np.ndarray, list[float]]:
    """Fit one language's centroids and rejection threshold, dropping undersized clusters."""
    vectors = [vector for vector in vectors if len(vector[0])]
    if not vectors:
        return np.zeros((0, _NUM_FEATURES), np.float32), []
    num_clusters = min(num_clusters, max(1, len(vectors) // EXAMPLES_PER_CENTROID))
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(CLUSTERING_STEPS):
        sizes = np.bincount(assignments)
        sums = np.zeros((len(sizes), _NUM_FEATURES), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[cluster][features] += weights
        sums = sums[sizes >= min(EXAMPLES_PER_CENTROID, sizes.max())]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        assignments = similarities.argmax(axis=1)
    log_lengths = np.log([len(features) for features, _ in vectors])
    return centroids, _fit_rejection_threshold(
        log_lengths, np.log(similarities.max(axis=1).clip(1e-6))
    )


def _fit_rejection_threshold(
    log_lengths: np.ndarray, log_similarities: np.ndarray
) -> list[float]:
    """Fit a line of log similarity against log length that lies below nearly all examples."""
    centered = log_lengths - log_lengths.mean()
    # Similarity grows roughly as sqrt(length), so regularize the slope toward 0.5. This prior
    # dominates when the lengths barely vary.
    slope = (centered @ log_similarities + 0.5) / (centered @ centered + 1)
    intercept = np.quantile(log_similarities - slope * log_lengths, 0.01) + np.log(
        REJECTION_SLACK
    )
    return [float(slope), float(intercept)]
