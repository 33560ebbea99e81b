import numpy as np
import pytest

from careroster.llm.lists import RaggedArray
from careroster.llm.minhash import Banding
from careroster.llm.queries import dedup_passages
from careroster.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    replace_words,
    find_component_roots,
    links,
    random_words,
    run_sql,
    shingles,
    with_clashing_columns,
    split_words,
)
from tests.support import to_multiset


def join_paragraphs(*paragraphs):
    return "\n".join(" ".join(words) for words in paragraphs)


def sliding_windows(text):
    words = split_words(text)
    return [tuple(words[start : start + 50]) for start in range(len(words) - 49)]


def expected_remaining_words(texts):
    """Return each document's words after brute-force paragraph and window deduplication."""
    paragraph_shingles = {}
    removed = {doc_id: set() for doc_id in texts}
    seen = {}
    for doc_id, text in texts.items():
        start = 0
        for line in text.split("\n"):
            if (count := len(split_words(line))) >= 50:
                paragraph_shingles[doc_id, start, count] = shingles(line)
            start += count
    for (doc_id, start, count), root in find_component_roots(
        paragraph_shingles, links(paragraph_shingles)
    ).items():
        if root != (doc_id, start, count):
            removed[doc_id].update(range(start, start + count))
    for doc_id, text in sorted(texts.items()):
        duplicate_paragraph_positions = set(removed[doc_id])
        for start, window in enumerate(sliding_windows(text)):
            span = set(range(start, start + 50))
            if (
                not span <= duplicate_paragraph_positions
                and seen.setdefault(window, doc_id) != doc_id
            ):
                removed[doc_id] |= span
    return {
        doc_id: [
            word for n, word in enumerate(split_words(text)) if n not in removed[doc_id]
        ]
        for doc_id, text in texts.items()
    }


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, recall=0.999)
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63, (5000, 100))

    def get_band_keys(columns):
        selected = hashes[:, columns]
        sets = RaggedArray.of_lengths(selected.ravel(), np.full(*selected.shape))
        return banding.keys(sets).values.reshape(5000, -1)

    assert (get_band_keys(slice(0, 90)) == get_band_keys(slice(10, 100))).any(
        axis=1
    ).mean() > 0.997
    assert (get_band_keys(slice(0, 60)) == get_band_keys(slice(40, 100))).any(
        axis=1
    ).mean() < 0.04
    with pytest.raises(ValueError):
        Banding.tuned(0.01)


def test_passage_dedup_matches_brute_force(spark):
    base = random_words(1, 200)
    passage = random_words(2, 50)
    lines = [random_words(n, 9) for n in range(3, 10)]
    texts = [
        join_paragraphs(random_words(100 + n, 60), replace_words(base, n, n % 3))
        for n in range(40)
    ]
    texts += [
        join_paragraphs(random_words(10, 300)[n : n + 100]) for n in range(0, 60, 4)
    ]
    texts += [
        join_paragraphs(
            ["é😀"] + random_words(200 + n, 70) + passage + random_words(300 + n, n)
        )
        for n in range(5)
    ]
    texts += [
        join_paragraphs(random_words(400 + n, 70) + random_words(11, 49) + [f"end{n}"])
        for n in range(2)
    ]
    texts += [join_paragraphs(random_words(500 + n, 5), *lines) for n in range(2)]
    texts += [
        join_paragraphs(random_words(12, 80), ["and", "again"], random_words(12, 80)),
        join_paragraphs(base).upper(),
    ]
    texts += [join_paragraphs(random_words(13, 50_000) + passage)]
    texts = dict(enumerate(texts))

    docs_df = documents(spark, texts.items())
    actual = remove_repeated_passages(
        docs_df, PassageDedupConfig(block_tokens=1000)
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in actual
    } == expected_remaining_words(texts)
    for row in actual:
        text = texts[row.doc_id]
        assert row.removed_words == len(split_words(text)) - len(split_words(row.text))
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text


def test_preserves_edge_case_rows(spark):
    text = join_paragraphs(random_words(1, 60))
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, text),
        (5, text),
        (None, text),
    ]
    actual_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, [*rows, (5, "x")]))
    )
    expected = [(1, ""), *rows[1:-1], (None, ""), (5, "x")]
    assert to_multiset(
        actual_df.select("doc_id", "text", "row", "firsts")
    ) == to_multiset((*row, "mine", "mine") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_removes_cross_document_duplicate_passages_from_sample_corpus(
    spark, sample_dir
):
    texts = dict(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    actual = dedup_passages(spark, sample_dir).collect()
    doc_id_by_hash = {}
    for row in actual:
        for window in set(sliding_windows(row.text)) & set(
            sliding_windows(texts[row.doc_id])
        ):
            assert doc_id_by_hash.setdefault(hash(window), row.doc_id) == row.doc_id
    assert 0.6 < np.mean([row.text == texts[row.doc_id] for row in actual]) < 0.95
