"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import Tokenizer

from careroster.llm.documents import integer_divide
from careroster.llm.workers import map_text_batches

ID_BYTES = 4
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 64
WORDS_PER_CALL = 64

_WORD_SEPARATOR = "~"
_WHITESPACE_PROBE = " It's  one,\ttwo\n\nor 33 étés ... (so)\r\nthey say "


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split into chunks of `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). The last chunk may be shorter. Null or empty text
    yields only `eos_token_id`. Each row is chunked independently, even if its `doc_id` is null or
    duplicated. Other columns are ignored.

    Args:
        tokenizer_file: Path to a `tokenizers` JSON file. It only needs to exist on the driver.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    chunks = map_text_batches(
        spark, _CachingEncoder(definition, capacity, eos_token_id), "array<binary>"
    )
    chunked_docs = docs.select("doc_id", chunks.alias("pieces"))
    return chunked_docs.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        integer_divide(length("ids"), ID_BYTES).alias("length"),
        "ids",
    )


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> Tokenizer:
    """Return a tokenizer shared by all tasks on a worker, since each new instance leaks a cache."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _CachingEncoder:
    """Per-task encoder that caches token ids by word when the tokenizer ignores whitespace."""

    def __init__(self, definition: Broadcast, capacity: int, eos_token_id: int):
        self._definition = definition
        self._piece_bytes = capacity * ID_BYTES
        self._end = eos_token_id.to_bytes(ID_BYTES, "little")
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = (
            self._by_words(texts)
            if self._ignores_spacing
            else self._ids(texts.to_pylist())
        )
        step = self._piece_bytes
        chunks = [
            [ids[start : start + step] for start in range(0, len(ids), step)]
            for ids in (text_ids + self._end for text_ids in encoded)
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    @cached_property
    def _ignores_spacing(self) -> bool:
        return self._ids([_WHITESPACE_PROBE]) == [
            b"".join(self._ids(_WHITESPACE_PROBE.split()))
        ]

    def _ids(self, texts: list[str]) -> list[bytes]:
        tokenizer = _get_tokenizer(self._definition.value)
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Encode words in separator-joined batches, then split the token ids on the separator."""
        (separator_ids,) = self._ids([_WORD_SEPARATOR])
        batches = [
            words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)
        ]
        encoded = []
        for batch, ids in zip(
            batches,
            self._ids([f" {_WORD_SEPARATOR} ".join(batch) for batch in batches]),
        ):
            parts = ids.split(separator_ids) if separator_ids else []
            is_valid = len(parts) == len(batch) and not any(
                len(part) % ID_BYTES for part in parts
            )
            encoded += parts if is_valid else self._ids(batch)
        return encoded

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words_by_text = pc.ascii_split_whitespace(texts)
        dict_array = words_by_text.flatten().dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.array(list(map(self._known.get, words)), object)
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for idx, word, ids in zip(
            cache_misses.tolist(),
            words[cache_misses],
            self._word_ids(words[cache_misses].tolist()),
        ):
            encoded[idx] = ids
            if (
                len(word) <= MAX_CACHED_WORD_LENGTH
                and len(self._known) < WORD_CACHE_SIZE
            ):
                self._known[word] = ids
        ordered_ids = pa.array(encoded, pa.binary()).take(dict_array.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words_by_text.offsets, ordered_ids), b""
        ).to_pylist()
