import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careroster.llm.packing import pack_pieces, assemble_sequences, place
from careroster.llm.queries import TOKENIZER_NAME, pack_documents, build_packing_plan
from careroster.llm.tokens import tokenize_documents
from tests.llm.corpus import documents, random_words, run_sql, with_clashing_columns

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "It's  été, ΟΔΟΣ ́x İ <|endoftext|>12 😀\x1c\x00\r\nend "),
    (5, "twice"),
    (5, "twice"),
    (None, "no id"),
    (6, " ".join(random_words(1, 3000))),
    (7, "z" * 3000),
]


def tokenizer_file(name=TOKENIZER_NAME):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def expected_pieces(rows, capacity, tokenizer_name=TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def count_sequences(placements, capacity):
    """Count sequences, asserting (sequence, offset, length) placements have no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    chunks = tokenize_documents(docs, tokenizer_file(name), capacity=100).collect()
    assert Counter(map(tuple, chunks)) == Counter(
        expected_pieces(EDGE_CASE_ROWS, 100, name)
    )


def test_large_chunks_pair_with_longest_fit_and_small_chunks_use_best_fit():
    sequences, offsets = place(np.array([60, 38, 35, 55, 80, 9, 20, 2]), 100)
    assert sequences.tolist() == [1, 1, 2, 2, 0, 2, 0, 1]
    assert offsets.tolist() == [0, 60, 55, 0, 0, 90, 80, 98]


@given(st.lists(st.integers(11, 30), max_size=8))
@settings(deadline=None)
def test_large_chunks_are_packed_optimally(lengths):
    def min_bins(remaining):
        if not remaining:
            return 0
        first, *rest = remaining
        candidates = [i for i, length in enumerate(rest) if first + length <= 30]
        return 1 + min(
            [min_bins(rest), *(min_bins(rest[:i] + rest[i + 1 :]) for i in candidates)]
        )

    placements = zip(*place(np.array(lengths, np.int64), 30), lengths)
    assert count_sequences(placements, 30) == min_bins(lengths)


def test_pools_are_packed_efficiently_and_token_ids_round_trip(spark):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, " ".join(random_words(n, rng.randrange(30)))) for n in range(10, 600)),
    ]
    chunks_df = with_clashing_columns(
        tokenize_documents(documents(spark, rows), tokenizer_file(), 128)
    )
    packed_df = pack_pieces(chunks_df, 128, pool_pieces=250)
    actual = packed_df.collect()
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 128
    )
    assert num_sequences <= 1.04 * sum(row.length for row in actual) / 128
    assert len(actual) == len(list(expected_pieces(rows, 128)))
    assert {(row.number, row.pool) for row in actual} == {("mine", "mine")}

    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_invalid_lengths_get_null_offsets(spark):
    chunks_df = spark.createDataFrame(
        [(None,), (-1,), (11,), (0,), (10,)], "length long"
    )
    offsets = {row.length: row.offset for row in pack_pieces(chunks_df, 10).collect()}
    assert offsets == {None: None, -1: None, 11: None, 0: 10, 10: 0}


def test_empty_input_returns_empty_plan(spark):
    assert build_packing_plan(documents(spark, [])).collect() == []


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    actual = pack_documents(spark, sample_dir).collect()
    expected = expected_pieces(
        run_sql(sample_dir, "SELECT doc_id, text FROM documents"), 2048
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (*c[:4], zlib.crc32(c[4])) for c in expected
    )
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 2048
    )
    assert num_sequences <= 1.01 * sum(row.length for row in actual) / 2048
