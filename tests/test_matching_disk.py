"""Tests for the disk usage of chart and name matching. The charts and names are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from careroster import filesystem
from careroster.operators import similarity
from careroster.operators.similarity import similar_texts
from careroster.plans.learning import chart_matching
from careroster.workspace import get_shared_folder
from tests.brute_force import edit_distance
from tests.support import to_multiset, find_plan_nodes, get_physical_plan

CHART_SCHEMA = "facility string, mrn string, values array<string>"


def make_match_probabilities(*field_masks):
    """Return a match probability per agreement pattern: 0.99 if it covers any mask, else 0.01."""
    patterns = range(chart_matching.PATTERNS)
    return np.array(
        [
            0.99 if any(p & mask == mask for mask in field_masks) else 0.01
            for p in patterns
        ]
    )


def test_unmatched_charts_are_not_paired_and_temp_files_are_removed(spark, monkeypatch):
    pair_members = chart_matching.pair_members
    paired_mrns = []

    def pair_members_spy(links, members):
        paired_mrns.extend(row.member.mrn for row in members.collect())
        return pair_members(links, members)

    monkeypatch.setattr(chart_matching, "pair_members", pair_members_spy)
    names = ["marianne", "mariane", *(letter * 6 for letter in "bcdfgh")]
    charts = [
        ("a", str(n), [name, None, "day", None, None, None])
        for n, name in enumerate(names)
    ]
    matches = chart_matching.likely_matches(
        spark.createDataFrame(charts, CHART_SCHEMA), make_match_probabilities(5), 0.5
    )
    assert to_multiset(matches.select("mrn_a", "mrn_b", "relation")) == to_multiset(
        [("0", "1", "match")]
    )
    assert sorted(paired_mrns) == ["0", "1"]
    temp_dir_glob = (
        f"{get_shared_folder(spark)}/careroster/{{likely_matches,linked_groups}}-*"
    )
    assert filesystem.glob(spark, temp_dir_glob) == []


def test_multi_pass_counts_and_matches_equal_single_pass(spark, monkeypatch):
    rng = random.Random(5)
    values = [None, "marianne", "mariane", "jo"]
    charts = spark.createDataFrame(
        [("a", str(n), rng.choices(values, k=6)) for n in range(40)], CHART_SCHEMA
    )

    def run_matching():
        counts = chart_matching.count_agreement_patterns(
            chart_matching.shared_groups(charts)
        )
        return counts.tolist(), to_multiset(
            chart_matching.likely_matches(charts, make_match_probabilities(5, 24), 0.5)
        )

    single_pass_result = run_matching()
    monkeypatch.setattr(chart_matching, "PASS_ROWS", 1)
    monkeypatch.setattr(chart_matching, "MAX_PASSES", 3)
    assert single_pass_result[1] and run_matching() == single_pass_result


def test_segment_signatures_are_generated_after_shuffle(spark):
    plans = {}

    def capture_plan(name, df):
        plans[name] = get_physical_plan(df)
        return df

    texts = spark.createDataFrame(
        [(1, "marianne"), (1, "mariane")], "key int, text string"
    )
    similar_texts(texts, texts, ["key"], 2, store=capture_plan)
    shuffles = find_plan_nodes(plans["similar_texts"], "Exchange")
    assert shuffles and not any(re.search(r"\bsignature#", node) for node in shuffles)


@pytest.mark.parametrize("crowd", [2, 1000])
def test_similar_texts_finds_all_pairs_with_skewed_keys(spark, salted, crowd):
    rows = [(0, "".join(letters)) for letters in product("ab", repeat=5)]
    rows += [(key, text) for key in (1, 2) for text in ("aaaaa", "aaab", "bbbbbb")]
    texts = spark.createDataFrame(rows, "key int, text string")
    pairs = [
        (k, a, b, edit_distance(a, b))
        for (k, a), (j, b) in product(rows, rows)
        if k == j
    ]
    assert to_multiset(similar_texts(texts, texts, ["key"], 2, crowd)) == to_multiset(
        p for p in pairs if p[3] <= 2
    )


def assert_finds_every_pair(spark, names, max_block_size):
    texts = spark.createDataFrame(
        [(7, name) for name in names], "rest bigint, text string"
    )
    pairs = [(7, a, b, edit_distance(a, b)) for a, b in product(names, names)]
    matches = similar_texts(texts, texts, ["rest"], 2, max_block_size)
    assert to_multiset(matches) == to_multiset(pair for pair in pairs if pair[3] <= 2)


def test_common_first_name_is_resegmented_without_deletion_variants(
    spark, salted, monkeypatch
):
    rng = random.Random(3)
    names = ["mary " + "".join(rng.choices("bcdfghklmnpr", k=10)) for _ in range(40)]
    names += [
        name[:pos] + name[pos + 1 :] + "x" * (pos % 2)
        for pos, name in enumerate(names[:15])
    ]
    monkeypatch.setattr(
        similarity, "_deletions", lambda *_: pytest.fail("deletions were listed")
    )
    monkeypatch.setattr(similarity, "PASS_TEXTS", 30)
    assert_finds_every_pair(spark, names, 10)


@pytest.mark.parametrize("task_texts", [10, 1000])
def test_multi_pass_deletion_matching_preserves_pairs_and_keys(
    spark, monkeypatch, task_texts
):
    names = [
        "".join(letters) for size in range(6) for letters in product("ab", repeat=size)
    ]
    monkeypatch.setattr(similarity, "PASS_TEXTS", 40)
    monkeypatch.setattr(similarity, "TASK_TEXTS", task_texts)
    assert_finds_every_pair(spark, names, 3)
