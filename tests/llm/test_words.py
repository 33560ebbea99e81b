import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from careroster.llm.lists import RaggedArray
from careroster.llm.words import Words, shingle_sets
from tests.llm.corpus import shingles, split_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\x00",
    "x" * 7,
    "y" * 31,
    " ",
    "\t",
    "\n",
    "\x0b",
    "\xa0",
    "😀",
]
text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
texts = st.lists(text_strategy, min_size=1, max_size=6)


@given(texts)
@settings(deadline=None)
def test_words_map_one_to_one_to_hashes(batch):
    hashes = Words(pa.array(batch)).hashes()
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in batch]
    pairs = {
        pair
        for text, row_hashes in zip(batch, hashes)
        for pair in zip(split_words(text), row_hashes.tolist())
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@given(texts, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(batch, width):
    hashed = [
        set(row_hashes.tolist())
        for row_hashes in shingle_sets(Words(pa.array(batch)).hashes(), width)
    ]
    unhashed = [shingles(text, width) for text in batch]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_ragged_array_counts_values_per_row():
    ragged = RaggedArray.of_lengths(
        np.array([3, 1, 3, 3, 3]), np.array([0, 3, 0, 2, 0])
    )
    distinct, counts = ragged.counted()
    assert [row.tolist() for row in distinct] == [[], [1, 3], [], [3], []]
    assert counts.tolist() == [1, 2, 2]
