import random
from collections import Counter

import numpy as np
import pytest

from careroster.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from careroster.llm.lists import RaggedArray
from careroster.llm.set_index import SetBlock, SkippingIndex
from careroster.llm.staging import Scratch
from tests.llm.corpus import (
    documents,
    replace_words,
    find_component_roots,
    links,
    random_words,
    shingles,
    with_clashing_columns,
)
from tests.support import to_multiset


def make_overlapping_texts():
    """Generate near-duplicate clusters, sliding windows, nested prefixes and shared boilerplate."""
    base = random_words(1, 120)
    boilerplate = random_words(2, 90)
    long_doc = random_words(3, 30_000)
    texts = [replace_words(base, n, n % 6) for n in range(90)]
    texts += [random_words(4, 300)[n : n + 100] for n in range(0, 200, 8)]
    texts += [random_words(5, 200)[: 4 + size] for size in (40, 50, 63, 100, 125, 157)]
    texts += [boilerplate + random_words(100 + n, n) for n in range(0, 60, 3)]
    texts += [random_words(200 + n, 5 + n, vocabulary=2) for n in range(50)]
    texts += [
        long_doc,
        long_doc[:25_000] + random_words(6, 5000),
        replace_words(long_doc, 1, 50),
    ]
    texts = [
        *map(" ".join, texts),
        None,
        "",
        " ",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        "a b c d e",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("percent", [50, 80, 100])
@pytest.mark.parametrize("index", [SetBlock, SkippingIndex])
def test_block_finds_all_similar_sets_no_larger_than_probe(index, percent):
    rng = random.Random(percent)
    bases = [set(rng.sample(range(60), rng.randint(1, 30))) for _ in range(25)]
    sets = [
        base ^ set(rng.sample(range(60), n % 4)) or base
        for base in bases
        for n in range(8)
    ]
    sizes = np.array(list(map(len, sets)))
    is_indexed = np.arange(len(sets)) % 5 > 0
    tokens = RaggedArray.of_lengths(np.concatenate(list(map(sorted, sets))), sizes)
    block = index(sizes, tokens, is_indexed, percent)
    for probe_id, match_ids, overlaps in block.matches(np.arange(len(sets))):
        probe_set, actual = sets[probe_id], dict(
            zip(match_ids.tolist(), overlaps.tolist())
        )
        expected = {
            n: len(probe_set & other)
            for n, other in enumerate(sets)
            if is_indexed[n]
            and 100 * len(probe_set & other) >= percent * len(probe_set | other)
        }
        assert actual.items() <= expected.items()
        assert all(n in actual for n in expected if sizes[n] <= len(probe_set))
    assert index is SetBlock or percent == 100 or block.derived > 50


def test_positional_filter_prunes_candidate_with_late_shared_token():
    early = [5, *range(100, 119)]
    late = [0, 1, 5, *range(200, 217)]
    probe = [5, *range(300, 321)]
    sizes = np.array([20, 20, 22])
    tokens = RaggedArray.of_lengths(np.array(early + late + probe), sizes)
    index = SkippingIndex(sizes, tokens, np.array([True, True, False]), 80)
    assert index.candidates(2).tolist() == [0]


def test_groups_match_brute_force_across_many_blocks(spark):
    texts = make_overlapping_texts()
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    roots = find_component_roots(sets, links(sets))
    groups_df = near_duplicate_groups(documents(spark, texts.items()), block_tokens=500)
    group_sizes = Counter(roots.values())
    assert to_multiset(groups_df.drop("row")) == to_multiset(
        (n, len(sets[n]), roots[n], group_sizes[roots[n]], roots[n] == n) for n in sets
    )


def test_pairs_match_brute_force_across_many_blocks(spark):
    texts = make_overlapping_texts()
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    canonical_ids = {
        ngrams: doc_id for doc_id, ngrams in reversed(sets.items()) if ngrams
    }
    result = similar_pairs(
        documents(spark, texts.items()), words=3, percent=75, block_tokens=500
    )
    assert to_multiset(result.members) == to_multiset(
        (n, len(ngrams), canonical_ids.get(ngrams, n)) for n, ngrams in sets.items()
    )
    assert to_multiset(result.pairs) == to_multiset(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in links(
            {doc_id: ngrams for ngrams, doc_id in canonical_ids.items()}, 75
        )
    )


def test_intermediate_row_count_is_linear_in_cluster_size(spark, monkeypatch):
    row_counts, original_table = {}, Scratch.table

    def record_row_count(scratch, name, df):
        df = original_table(scratch, name, df)
        row_counts[name] = df.count() if name in ("at-home", "abroad") else None
        return df

    monkeypatch.setattr(Scratch, "table", record_row_count)
    rows = [
        (n, " ".join(replace_words(random_words(1, 150), n, 1))) for n in range(2000)
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), block_tokens=5000)
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert row_counts["at-home"] + row_counts["abroad"] < 1.1 * len(rows)


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    text = " ".join(random_words(1, 50))
    other_text = " ".join(random_words(2, 50))
    expected = [(7, text), (7, other_text), (None, "alone"), (1, None), (2, "")]
    rows = [*expected, (7, text), (None, text), (8, f"{text} more")]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df.select("doc_id", "text")
    ) == to_multiset(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
