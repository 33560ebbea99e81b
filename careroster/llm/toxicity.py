"""Score toxicity with exact k-nearest-neighbor search by TF-IDF cosine similarity.

Abusive text consists mostly of ordinary words, so neighbors over the full vocabulary would only
share its topic. The vectors therefore have one dimension per word or stem associated with toxicity
in the labelled examples, plus one for all out-of-vocabulary words. The nearest examples cast a
distance-weighted vote, which logistic calibration converts to a probability.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log, min_by, struct, when

from careroster.llm.block_max import BlockMaxIndex
from careroster.llm.documents import hash_fraction, with_struct_fields
from careroster.llm.lists import RaggedArray
from careroster.llm.staging import Scratch
from careroster.llm.words import WHITE_SPACE, Words, shingle_sets
from careroster.llm.workers import (
    to_arrow_data_type,
    document_frequencies,
    inverse_document_frequency,
    map_text_batches,
    make_struct_array,
)
from careroster.operators.frames import broadcast_if_few_rows

TOXICITY_THRESHOLD = 0.7
STEM_BYTES = (4, 6)
# Added to a neighbor's distance before it is inverted, so that no single neighbor dominates.
VOTE_SMOOTHING = 0.1

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_PREDICTION_SCHEMA = "score double, neighbors array<struct<doc_id: long, similarity: double, toxic_share: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """k-NN toxicity classifier. Examples with identical vectors share one index entry.

    Attributes:
        vocabulary: Hashes of the selected terms. The out-of-vocabulary bucket takes the next index.
        idf: IDF weight of each term.
        doc_ids, examples, toxic: For each entry, a representative document id, the example count
            and the toxic example count.
        curve: Slope and intercept that map the vote to log odds.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    neighbors: int
    curve: tuple[float, float] = (0.0, 0.0)

    def judge(self, texts: pa.Array) -> list[tuple[float, list[tuple]]]:
        """Return each text's toxicity score and the neighbors that contributed to it."""
        terms, counts = _term_counts(texts, self.vocabulary)
        weights = RaggedArray(_weights(terms, counts, self.idf), terms.offsets)
        cache = {}
        predictions = []
        for vector in zip(terms, weights):
            key = b"".join(vector)
            if key not in cache:
                cache[key] = self._verdict(*vector)
            predictions.append(cache[key])
        return predictions

    def vote(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        held_out: tuple[int, int] = (-1, 0),
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the neighbors' weighted toxic fraction, entry indices and cosine similarities.

        `held_out` is the (entry, label) of one example to exclude from the vote.
        """
        entries, similarities = self.index.nearest(terms, weights, self.neighbors + 1)
        is_held_out = entries == held_out[0]
        example_counts = self.examples[entries] - is_held_out
        toxic_fractions = (
            self.toxic[entries] - is_held_out * held_out[1]
        ) / np.maximum(example_counts, 1)
        neighbor_counts = np.clip(
            self.neighbors - (np.cumsum(example_counts) - example_counts),
            0,
            example_counts,
        )
        vote_weights = neighbor_counts / (1 - similarities + VOTE_SMOOTHING)
        vote = (
            float(vote_weights @ toxic_fractions / vote_weights.sum())
            if neighbor_counts.any()
            else 0.0
        )
        return vote, entries[neighbor_counts > 0], similarities[neighbor_counts > 0]

    def _verdict(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[float, list[tuple]]:
        vote, entries, similarities = self.vote(terms, weights)
        neighbor_columns = (
            self.doc_ids[entries],
            similarities,
            self.toxic[entries] / self.examples[entries],
        )
        score = float(_sigmoid(self.curve[0] * vote + self.curve[1]))
        return score, list(zip(*(column.tolist() for column in neighbor_columns)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbors: int = 7,
    max_examples: int = 50_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents sampled from `labels` (`doc_id`, `toxic`).

    IDF weights are computed over all of `docs`. Labels with a null in either column are ignored,
    and conflicting labels resolve to toxic. Near-duplicates with the same label count as one
    example. Scores are calibrated on leave-one-out votes. With no examples, every score is 0.5;
    with only one class, every score is close to that class's label.
    """
    spark = docs.sparkSession
    with Scratch(spark, "toxicity") as scratch:
        examples = scratch.table(
            "examples", _sample_examples(docs, labels, max_examples)
        )
        vocabulary = _select_toxic_terms(examples, max_terms)

        def vectorize(texts: pa.Array) -> pa.Array:
            terms, counts = _term_counts(texts, vocabulary)
            # A single-term vector normalizes to the same unit vector regardless of its count.
            counts[terms.lengths[terms.owners] == 1] = 1
            return make_struct_array(
                terms=terms.to_arrow(), counts=terms.to_arrow(counts)
            )

        vector = map_text_batches(
            spark, vectorize, "terms array<long>, counts array<long>"
        )
        entries = (
            with_struct_fields(examples, vector)
            .groupBy("terms", "counts")
            .agg(
                min_by("doc_id", struct(-col("toxic"), "doc_id")).alias("doc_id"),
                F.count("*").alias("examples"),
                F.sum("toxic").alias("toxic"),
            )
            .orderBy("terms", "counts")
            .limit(max_examples)
            .toArrow()
        )

    def extract_features(texts: pa.Array) -> np.ndarray:
        return _term_counts(texts, vocabulary)[0].values

    idf = inverse_document_frequency(
        *document_frequencies(docs, extract_features, len(vocabulary) + 1)
    )
    terms = RaggedArray.from_arrow(entries["terms"])
    weights = _weights(terms, RaggedArray.from_arrow(entries["counts"]).values, idf)
    entry_columns = (
        entries[name].to_numpy() for name in ("doc_id", "examples", "toxic")
    )
    index = BlockMaxIndex(terms, weights, len(idf))
    model = ToxicityModel(vocabulary, idf, index, *entry_columns, neighbors)
    return replace(model, curve=_calibrate(model, terms, weights))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and the contributing `neighbors`.

    Only `text` is read, so identical texts get identical scores. A text with no words has no
    neighbors and gets the lowest score. Similarity ties go to the entry indexed first.
    """
    return with_struct_fields(docs, _predict_toxicity(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    return docs.where(_predict_toxicity(docs, model)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    row_type = to_arrow_data_type(_PREDICTION_SCHEMA)
    return map_text_batches(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.judge(texts), row_type),
        _PREDICTION_SCHEMA,
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample examples as `doc_id`, `text` and `toxic`, keeping one row per near-duplicate group."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
    sample_key = hash_fraction(lit("sample"), "doc_id")
    sampled_labels = (
        valid_labels.where(sample_key * valid_labels.count() < 2 * sample_size)
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(sample_key)
        .limit(sample_size)
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_few_rows(sampled_labels, sample_size), "doc_id"
    )
    return (
        labelled.withColumn(
            "min_hash", map_text_batches(docs.sparkSession, _min_hashes, "long")
        )
        .groupBy("min_hash", "toxic")
        .agg(
            F.min(struct(col("doc_id").cast("long").alias("doc_id"), "text")).alias(
                "first"
            )
        )
        .select("first.*", "toxic")
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    """XOR each text's two smallest shingle hashes into a key that near-duplicates tend to share."""
    sets = shingle_sets(Words(texts).hashes(), 5)
    return pa.array(
        [np.bitwise_xor.reduce(shingles[:2]) for shingles in sets], pa.int64()
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms that are significantly more common in toxic examples, using a G-test."""
    total, total_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not total:
        return np.zeros(0, np.int64)

    def log_likelihood(toxic_count: Column, count: Column) -> Column:
        parts = [
            when(n > 0, n * log(n / count)).otherwise(0)
            for n in (toxic_count, count - toxic_count)
        ]
        return parts[0] + parts[1]

    toxic_count = col("toxic")
    count = col("count")
    gain = (
        log_likelihood(toxic_count, count)
        + log_likelihood(total_toxic - toxic_count, total - count)
        - log_likelihood(lit(total_toxic), lit(total))
    )
    terms = map_text_batches(examples.sparkSession, _extract_terms, "array<long>")
    selected_terms = (
        examples.select("toxic", terms.alias("terms"))
        .select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("count"), F.sum("toxic").alias("toxic"))
        .where(
            (toxic_count / count > (1 + total_toxic / total) / 2)
            & (gain > math.log(total))
        )
        .orderBy(gain.desc(), "term")
        .limit(max_terms)
    )
    return selected_terms.toArrow()["term"].to_numpy()


def _hash_word_forms(texts: pa.Array) -> list[RaggedArray]:
    """Hash each text's lowercased words, truncated to each stem length and then in full."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    words = Words(normalized, _SEPARATORS)
    return [words.hashes(length) for length in (*STEM_BYTES, None)]


def _extract_terms(texts: pa.Array) -> pa.Array:
    forms = _hash_word_forms(texts)
    interleaved = np.column_stack([form.values for form in forms]).ravel()
    return RaggedArray(interleaved, len(forms) * forms[0].offsets).distinct().to_arrow()


def _term_counts(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct term ids and their counts.

    Each word maps to its shortest form in the vocabulary.
    """
    forms = _hash_word_forms(texts)
    vocab_indices = pc.coalesce(
        *(pc.index_in(form.values, pa.array(vocabulary)) for form in forms)
    )
    term_ids = vocab_indices.fill_null(len(vocabulary)).to_numpy()
    distinct_terms, counts = RaggedArray(term_ids, forms[0].offsets).counted()
    return (
        RaggedArray(distinct_terms.values.astype(np.int64), distinct_terms.offsets),
        counts,
    )


def _weights(terms: RaggedArray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalized TF-IDF weights."""
    weights = (1 + np.log(counts)) * idf[terms.values]
    return weights / np.sqrt(np.bincount(terms.owners, weights**2))[terms.owners]


def _calibrate(
    model: ToxicityModel, terms: RaggedArray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression on smoothed labels, solved with Newton's method."""
    samples = [
        (model.vote(*vector, (entry, label))[0], label, counts[entry])
        for label, counts in enumerate([model.examples - model.toxic, model.toxic])
        for entry, vector in enumerate(zip(terms, RaggedArray(weights, terms.offsets)))
        if counts[entry]
    ]
    votes, labels, counts = np.array(samples, float).reshape(-1, 3).T
    num_toxic = counts @ labels
    num_clean = counts @ (1 - labels)
    prior_coefs = 0.0, math.log((num_toxic + 1) / (num_clean + 1))
    if not num_toxic or not num_clean:
        return prior_coefs
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (counts * fitted * (1 - fitted)) @ inputs + 1e-3 * np.eye(
            2
        )
        coefs += np.linalg.solve(hessian, inputs.T @ (counts * (targets - fitted)))
    return (float(coefs[0]), float(coefs[1])) if coefs[0] > 0 else prior_coefs


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2
