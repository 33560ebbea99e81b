"""Unsupervised record linkage: estimate the probability that two charts belong to one person.

Uses the Fellegi-Sunter model ("A Theory for Record Linkage", 1969), fitted by
expectation-maximization. Alongside same-person and unrelated pairs, a third latent class models
same-household pairs, so that couples and care home residents are not falsely matched.

Fitting counts pairs without materializing them. Each field set is encoded as a bitmask. Grouping
charts by a set's values gives the number of pairs that agree on at least those fields, and
inclusion-exclusion gives the exact count of each agreement pattern over all pairs. Fitting is
therefore linear in the number of charts.

The fitted model determines the blocking keys: the field sets a pair must agree on to be a plausible
match. Every such candidate pair is scored, allowing for typos in names. Charts with identical
details are scored once as a group, so each duplicate adds only one row.

Charts are exploded to one row per field set, so the sets are processed in passes, each freeing its
disk space before the next begins. Chart details are joined to pairs only for scoring.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    stack,
    struct,
    trim,
    when,
    xxhash64,
)

from careroster.functions.contacts import (
    PLACEHOLDER_BIRTH_DATES,
    parse_address,
    parse_name,
    usable_phone,
)
from careroster.functions.text import empty_to_null
from careroster.layouts import PATIENT, WALK_IN_MRN
from careroster.operators.frames import union_all
from careroster.operators.pairs import pair_members
from careroster.operators.similarity import similar_texts
from careroster.operators.skew import enrich_by_key
from careroster.plans.patients.history import get_latest_values
from careroster.profiles import PROFILES, Profile
from careroster.sources.tables import Source, open_tables, patient_rows
from careroster.staging import Scratch, stored
from careroster.workspace import checkpoint_frame

logger = logging.getLogger(__name__)

FIELDS = (
    "first_name",
    "last_name",
    "birth_date",
    "home_phone",
    "cell_phone",
    "address",
)
PATTERNS = 2 ** len(FIELDS)

# A fuzzy name match requires at least this many characters per edit, and at most `MAX_EDITS` across
# both names. Its agreement score is the normalized Levenshtein similarity.
CHARS_PER_EDIT = 3
MAX_EDITS = 2

# The number of (chart, field set) rows above which another pass is worthwhile. With `MAX_PASSES`
# passes, each needs less disk space than merging the rosters into charts.
PASS_ROWS = 4_000_000
MAX_PASSES = 8

# Initial per-field agreement probabilities for same-person and same-household pairs.
_INITIAL_AGREEMENT_PROBS = (
    (0.9, 0.9, 0.9, 0.6, 0.4, 0.7),
    (0.01, 0.5, 0.001, 0.6, 0.01, 0.9),
)
_FIT_ITERATIONS = 200
_IGNORED_COLUMNS = ("address_line2", "city", "state", "zip")
_FIELD_INDICES = range(len(FIELDS))
_NAMES = _FIELD_INDICES[:2]
_OTHERS = _FIELD_INDICES[2:]
_AGREEMENT_MATRIX = (np.arange(PATTERNS)[:, None] >> np.arange(len(FIELDS))) & 1


@dataclass(frozen=True)
class MatchModel:
    """Class priors and field agreement rates for same-person, same-household and unrelated pairs."""

    shares: np.ndarray
    agreement: np.ndarray

    def posteriors(self) -> np.ndarray:
        """Return the posterior probability of each class for each agreement pattern."""
        likelihoods = np.where(
            _AGREEMENT_MATRIX[:, None, :], self.agreement, 1 - self.agreement
        )
        joint = self.shares * likelihoods.prod(axis=2)
        return joint / joint.sum(axis=1, keepdims=True)


def learn_chart_matching(
    spark: SparkSession,
    source: Source,
    *,
    profiles: Sequence[Profile] = PROFILES,
    min_probability: float = 0.05,
) -> DataFrame:
    """Fit the model and return duplicate charts and matches that reach `min_probability`.

    Charts with identical details form a group, identified by its lowest chart key. A row whose
    `relation` is `copy` assigns chart b to chart a's group, and its probability applies to any pair
    within that group. A `match` links two groups and applies to every pair across them. Use
    `expand_chart_pairs` to list the individual pairs. Each row includes per-field agreement scores
    from 0 to 1, or null where a value is missing.
    """
    rows = patient_rows(open_tables(spark, source), profiles)
    with Scratch(spark, "learn_chart_matching") as scratch:
        charts = scratch.table("charts", prepare_charts(rows))
        model = fit(count_agreement_patterns(shared_groups(charts)))
        same_person_agreement = dict(zip(FIELDS, model.agreement[0].tolist()))
        logger.info("Agreement within one person: %s", same_person_agreement)
        return likely_matches(charts, model.posteriors()[:, 0], min_probability)


def prepare_charts(rows: DataFrame) -> DataFrame:
    """Return each patient's latest normalized `values` in `FIELDS` order, null where missing."""
    rows = rows.withColumns(dict.fromkeys(_IGNORED_COLUMNS, lit(None).cast("string")))
    records = get_latest_values(rows.where(col("mrn") != WALK_IN_MRN))
    parsed_fields = {**parse_name("patient_name"), **parse_address("full_address")}

    def normalize(column: str) -> Column:
        text = lower(coalesce(column, parsed_fields[column]))
        return empty_to_null(regexp_replace(text, r"[^\p{L}\p{N}]+", ""))

    birth_date = empty_to_null(trim("birth_date"))
    values = array(
        normalize("first_name"),
        normalize("last_name"),
        when(~birth_date.isin(*PLACEHOLDER_BIRTH_DATES), birth_date),
        usable_phone("home_phone"),
        usable_phone("cell_phone"),
        normalize("address_line1"),
    )
    return records.select(*PATIENT, values.alias("values"))


def shared_groups(charts: DataFrame) -> DataFrame:
    """Count the `groups` of two or more charts agreeing on each set of `fields`, by size (`count`)."""
    group_key = xxhash64(*_masked_values(_FIELD_INDICES)).alias("group")

    def count_groups_by_size(field_sets: Sequence[int]) -> DataFrame:
        sizes = (
            _explode_field_sets(charts, field_sets).groupBy("fields", group_key).count()
        )
        non_singletons = sizes.where(col("count") > 1)
        return non_singletons.groupBy("fields", "count").agg(count("*").alias("groups"))

    with Scratch(charts.sparkSession, "shared_groups") as scratch:
        pass_results = [
            scratch.table("sizes", count_groups_by_size(sets))
            for sets in _plan_blocking_passes(charts, range(PATTERNS))
        ]
        return checkpoint_frame(union_all(pass_results))


def count_agreement_patterns(groups: DataFrame) -> np.ndarray:
    """Count the chart pairs with each exact agreement pattern."""
    size = col("count").cast("decimal(18, 0)")
    totals = (
        groups.groupBy("fields").agg(F.sum(size * (size - 1) * col("groups"))).collect()
    )
    return to_exact_counts(
        {fields: int(ordered_pairs) // 2 for fields, ordered_pairs in totals}
    )


def to_exact_counts(cumulative_counts: Mapping[int, int]) -> np.ndarray:
    """Convert counts of pairs agreeing on at least each field set to exact pattern counts."""
    counts = [cumulative_counts.get(pattern, 0) for pattern in range(PATTERNS)]
    for bit in (1 << index for index in _FIELD_INDICES):
        counts = [
            n if pattern & bit else n - counts[pattern | bit]
            for pattern, n in enumerate(counts)
        ]
    return np.array(counts, dtype=float).clip(min=0)


def fit(counts: np.ndarray) -> MatchModel:
    """Fit the model to pattern counts using EM. A weak prior prevents zero probabilities."""
    total_pairs = counts.sum() + 1
    chance_agreement = (counts @ _AGREEMENT_MATRIX + 0.5) / total_pairs
    similar_fraction = (
        counts[_AGREEMENT_MATRIX.sum(axis=1) >= 3].sum() + 1
    ) / total_pairs
    model = MatchModel(
        np.array([similar_fraction / 2, similar_fraction / 2, 1.0]),
        np.array([*_INITIAL_AGREEMENT_PROBS, chance_agreement]),
    )
    prior = model.agreement
    for _ in range(_FIT_ITERATIONS):
        expected_counts = model.posteriors() * counts[:, None]
        class_sizes = expected_counts.sum(axis=0) + 1
        model = MatchModel(
            class_sizes / class_sizes.sum(),
            (expected_counts.T @ _AGREEMENT_MATRIX + prior) / class_sizes[:, None],
        )
    return model


def likely_matches(
    charts: DataFrame, probabilities: np.ndarray, min_probability: float
) -> DataFrame:
    """Return exact duplicates and likely matches, given each agreement pattern's match probability."""
    likely_patterns = np.flatnonzero(probabilities >= min_probability).tolist()
    minimal_patterns = [
        a
        for a in likely_patterns
        if a and not any(0 < b < a and a & b == b for b in likely_patterns)
    ]
    charts = charts.select(struct(*PATIENT).alias("member"), "values")
    grouped = enrich_by_key(
        charts, ["values"], ["member"], aggregates={"first": F.min("member")}
    )
    is_representative = col("first") == col("member")

    with Scratch(charts.sparkSession, "likely_matches") as scratch:
        copy_of = when(~is_representative, col("first")).alias("copy_of")
        grouped = scratch.table("grouped", grouped.select(copy_of, "member", "values"))
        duplicates = grouped.where(isnotnull("copy_of")).toDF("a", "b", "values_a")
        duplicates = duplicates.withColumns(
            {"values_b": col("values_a"), "relation": lit("copy")}
        )
        representatives = grouped.where(isnull("copy_of")).drop("copy_of")
        matches = _find_candidate_pairs(
            representatives, minimal_patterns, scratch
        ).withColumn("relation", lit("match"))

        agreement_columns = [f"{field}_agreement" for field in FIELDS]
        scored = (
            union_all([duplicates, matches])
            .withColumns(
                dict(
                    zip(
                        agreement_columns,
                        _agreement_scores(col("values_a"), col("values_b")),
                    )
                )
            )
            .withColumn(
                "match_probability",
                _match_probability(list(map(col, agreement_columns)), probabilities),
            )
        )
        # Materialize first, or Spark would inline all the scoring expressions into the filter.
        scored = scratch.table(
            "scored",
            scored.select(
                *_pair_key_columns(),
                "relation",
                *agreement_columns,
                "match_probability",
            ),
        )
        is_likely = (col("relation") == "copy") | (
            col("match_probability") >= min_probability
        )
        return stored("chart_matches", scored.where(is_likely))


def expand_chart_pairs(matches: DataFrame) -> DataFrame:
    """Expand the output of `learn_chart_matching` into chart pairs with match probabilities."""
    a, b = (
        struct(*(col(f"{key}_{side}").alias(key) for key in PATIENT)) for side in "ab"
    )
    group_of_b = when(col("relation") == "copy", a).otherwise(b)
    matches = checkpoint_frame(matches)
    members = matches.select(
        stack(lit(2), a, a, group_of_b, b).alias("group", "member")
    )
    links = matches.select(
        a.alias("group"), group_of_b.alias("other"), "match_probability"
    )
    pairs = pair_members(links.distinct(), checkpoint_frame(members.distinct()))
    return pairs.select(*_pair_key_columns(), "match_probability")


def _pair_key_columns() -> list[Column]:
    return [col(side)[key].alias(f"{key}_{side}") for side in "ab" for key in PATIENT]


def _plan_blocking_passes(
    charts: DataFrame, field_sets: Sequence[int]
) -> list[Sequence[int]]:
    """Distribute field sets round-robin across one or more passes, based on the chart count."""
    required_passes = math.ceil(charts.count() * len(field_sets) / PASS_ROWS)
    num_passes = max(1, min(required_passes, len(field_sets), MAX_PASSES))
    return [field_sets[start::num_passes] for start in range(num_passes)]


def _find_candidate_pairs(
    charts: DataFrame, field_sets: Sequence[int], scratch: Scratch
) -> DataFrame:
    """Return the pairs (`a`, `b`) that agree on any field set, allowing for typos in names.

    Each row includes `values_a` and `values_b`.
    """
    pass_results = [
        _build_linked_groups(charts, sets, scratch)
        for sets in _plan_blocking_passes(charts, field_sets)
    ]
    links, members = map(union_all, zip(*pass_results))
    candidate_charts = scratch.table(
        "paired", charts.join(members, "member", "left_semi")
    )
    pairs = scratch.table(
        "pairs", pair_members(links, members).select("a", "b").distinct()
    )
    return pairs.join(candidate_charts.toDF("a", "values_a"), "a").join(
        candidate_charts.toDF("b", "values_b"), "b"
    )


def _build_linked_groups(
    charts: DataFrame, field_sets: Sequence[int], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Build links and members for `pair_members`, grouping charts that are equal on a field set.

    Most charts have no candidate match and are filtered out as early as possible.
    """
    keyed = _explode_field_sets(charts, field_sets).select(
        "member",
        xxhash64("fields", *_masked_values(_OTHERS)).alias("rest"),
        concat_ws(" ", *_masked_values(_NAMES)).alias("text"),
    )
    with_block_sizes = enrich_by_key(
        keyed, ["rest"], ["member"], aggregates={"charts": count("*")}
    )
    group_key, other_key = (
        xxhash64("rest", column) for column in ("text", "other_text")
    )

    with Scratch(charts.sparkSession, "linked_groups") as pass_scratch:
        keyed = pass_scratch.table(
            "keyed", with_block_sizes.where(col("charts") > 1).drop("charts")
        )
        name_counts = pass_scratch.table("names", keyed.groupBy("rest", "text").count())
        names = name_counts.drop("count")
        similar_names = similar_texts(
            names, names, ["rest"], MAX_EDITS, store=pass_scratch.table
        )
        cross_links = similar_names.where(col("text") < col("other_text")).select(
            group_key, other_key
        )
        self_links = name_counts.where(col("count") > 1).select(group_key, group_key)
        links = scratch.table(
            "links", cross_links.union(self_links).toDF("group", "other")
        )
        linked_groups = links.select(explode(array("group", "other")).alias("group"))
        members = keyed.select(group_key.alias("group"), "member").join(
            linked_groups, "group", "left_semi"
        )
        return links, scratch.table("members", members)


def _agreement_scores(a: Column, b: Column) -> list[Column]:
    """Return the per-field agreement scores for two charts' value arrays."""
    edits = [levenshtein(a[index], b[index]) for index in _NAMES]
    max_lengths = [greatest(F.length(a[index]), F.length(b[index])) for index in _NAMES]
    allowed_edits = [
        least(length / CHARS_PER_EDIT, lit(MAX_EDITS)) for length in max_lengths
    ]
    is_similar = [edits[n] <= allowed_edits[n] for n in _NAMES]
    within_edit_limit = (
        sum(when(is_similar[n], edits[n]).otherwise(0) for n in _NAMES) <= MAX_EDITS
    )
    name_scores = [
        when(is_similar[n] & within_edit_limit, 1 - edits[n] / max_lengths[n])
        for n in _NAMES
    ]
    exact_scores = [(a[index] == b[index]).cast("double") for index in _FIELD_INDICES]
    return [
        *map(coalesce, name_scores, exact_scores),
        *exact_scores[len(name_scores) :],
    ]


def _match_probability(
    agreements: Sequence[Column], probabilities: np.ndarray
) -> Column:
    """Compute the match probability by interpolating log odds over the name agreement patterns."""
    clipped = probabilities.clip(1e-300, 1 - 1e-15)
    log_odds = lit(np.log(clipped / (1 - clipped)).tolist())
    first, last, *other_scores = (
        coalesce(agreement, lit(0.0)) for agreement in agreements
    )
    base_mask = _field_bitmask(
        [lit(False), lit(False), *(score == 1 for score in other_scores)]
    )
    weights = [
        (1 - first) * (1 - last),
        first * (1 - last),
        (1 - first) * last,
        first * last,
    ]
    interpolated = sum(
        weight * log_odds[base_mask + name_mask]
        for name_mask, weight in enumerate(weights)
    )
    return 1 / (1 + exp(-interpolated))


def _field_bitmask(flags: Iterable[Column]) -> Column:
    return sum(when(flag, 1 << index).otherwise(0) for index, flag in enumerate(flags))


def _explode_field_sets(charts: DataFrame, field_sets: Sequence[int]) -> DataFrame:
    """Explode each chart into one row per set of `fields` whose values are all non-null."""
    non_null_mask = _field_bitmask(
        col("values")[index].isNotNull() for index in _FIELD_INDICES
    )
    return (
        charts.withColumn("known", non_null_mask)
        .withColumn("fields", explode(lit(list(field_sets)).cast("array<int>")))
        .where(col("fields").bitwiseAND(col("known")) == col("fields"))
    )


def _masked_values(indices: Iterable[int]) -> list[Column]:
    """Return the values at the given indices, nulling those not in the row's `fields` bitmask."""
    values, fields = col("values"), col("fields")
    return [when(fields.bitwiseAND(1 << index) > 0, values[index]) for index in indices]
