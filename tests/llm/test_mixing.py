from collections import Counter

import pytest

from careroster.llm.mixing import mix_sources, mixed_documents
from careroster.llm.queries import source_mix
from tests.llm.corpus import (
    documents,
    random_words,
    run_sql,
    with_clashing_columns,
    split_words,
)
from tests.support import to_multiset

ROWS = [
    *(
        (n, " ".join(random_words(n, n % 40)), "hot" if n % 2 else f"s{n % 8}")
        for n in range(600)
    ),
    (600, "a tiny source", "Z"),
    (601, "another\ttiny\none", "é"),
    (602, " ".join(random_words(1, 2000)), None),
    (603, None, "blank"),
    (604, " \t", "blank"),
    (None, "no id", "hot"),
    (605, "said twice", "Z"),
    (605, "said twice", "Z"),
]


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(sources)}
    targets = {}
    while True:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if rate * weights[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | {name: rate * weight for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(actual_rows, input_rows):
    targets = expected_targets(input_rows)
    sampled_words = Counter()
    for row in actual_rows:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert to_multiset((row.doc_id, row.size) for row in actual_rows) == to_multiset(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(documents(spark, ROWS, "source"))


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, (1, 2, 3), block_words=16)


def test_targets_are_capped_redistributed_and_met_within_rounding(mix):
    assert_meets_targets(mix.documents.collect(), ROWS)


def test_blocks_are_full_and_every_schedule_prefix_is_balanced(mix):
    words_by_slot, slot_sources = Counter(), {}
    for row in sorted(mix.schedule.collect(), key=lambda row: (row.slot, row.offset)):
        assert row.offset == words_by_slot[row.slot]
        assert slot_sources.setdefault(row.slot, row.source) == row.source
        words_by_slot[row.slot] += row.length
    totals = Counter(slot_sources.values())
    running_counts = Counter()
    assert sum(num_words != 16 for num_words in words_by_slot.values()) <= len(totals)
    for num_slots, source in enumerate(slot_sources.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - num_slots * n / len(slot_sources)) < 6
            for name, n in totals.items()
        )


def test_schedule_is_independent_of_row_order_and_partitioning(spark, mix):
    reversed_docs = documents(spark, ROWS[::-1], "source", partitions=1)
    reversed_mix = mix_sources(reversed_docs, (1, 2, 3), block_words=16)
    assert to_multiset(reversed_mix.schedule) == to_multiset(mix.schedule)


def test_returns_whole_documents_with_rounded_copy_counts(docs, mix):
    mixed_df = mixed_documents(docs, mix)
    expected = Counter()
    for row in mix.documents.where("size > 0").collect():
        expected[row.doc_id] += int(row.taken / row.size + 0.5)
    actual_rows = mixed_df.collect()
    assert (
        Counter(row.doc_id for row in actual_rows) == +expected and expected[605] == 6
    )
    assert mixed_df.columns == docs.columns and {row[:3] for row in actual_rows} <= set(
        ROWS
    )


def test_named_weights_exclude_unlisted_sources(docs):
    mix = mix_sources(docs, {"hot": 3, None: 1}, budget=0.5)
    actual = dict(
        mix.documents.where("taken > 0").groupBy("source").sum("taken").collect()
    )
    total_words = sum(len(split_words(text)) for _, text, _ in ROWS)
    assert actual == pytest.approx(
        {"hot": total_words * 3 / 8, None: total_words / 8}, abs=0.5
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_samples_nothing(spark, rows):
    mix = mix_sources(documents(spark, rows, "source"), (1, 2, 3))
    assert [(row.target, row.taken) for row in mix.documents.collect()] == [
        (0, 0)
    ] * len(rows)


def test_sample_corpus_meets_targets(spark, sample_dir):
    rows = run_sql(sample_dir, "SELECT doc_id, text, source FROM documents")
    assert_meets_targets(source_mix(spark, sample_dir).collect(), rows)
