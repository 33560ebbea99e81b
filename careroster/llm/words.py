"""Vectorized 64-bit hashing of words and word shingles over batches of texts.

Two different words or shingles are treated as equal only on a hash collision, which has a
probability of about 1 in 10^19 for a given pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from careroster.llm.lists import RaggedArray, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

# Words up to this many bytes are hashed in vectorized 8-byte chunks; longer words individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROLLING_BASE = 0x9E3779B97F4A7C15


class Words:
    """A batch of ASCII-lowercased texts split into words.

    Attributes:
        data: UTF-8 bytes of the texts, each followed by a line feed.
        text_starts: Byte offset of each text in `data`.
        starts, stops: Start and end byte offsets of each word in `data`.
        offsets: Index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        encoded = (
            pc.ascii_lower(texts).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        self._bytes = b"\n".join([*encoded, b" " * 8])
        self.data = np.frombuffer(self._bytes, np.uint8)
        self.text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        translation_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self._bytes.translate(translation_table), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.stops = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def hashes(self, prefix_bytes: int | None = None) -> RaggedArray:
        """Hash each text's words, optionally truncated to `prefix_bytes` bytes."""
        lengths = self.stops - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self._bytes, strides=1)
        hashes = mix_bits(lengths.astype(np.uint64))
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            chunk_lengths = np.minimum(lengths[pending] - offset, 8)
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[chunk_lengths]
            )
            hashes[pending] = mix_bits(hashes[pending] ^ chunks)
            pending = np.flatnonzero(lengths > offset + 8)
        for idx, start in zip(pending, self.starts[pending]):
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self._bytes[start : start + lengths[idx]]
            )
        return RaggedArray(hashes.view(np.int64), self.offsets)

    def line_offsets(self) -> np.ndarray:
        """Return the index of each line's first word, followed by the total word count."""
        line_ends = np.flatnonzero(self.data == ord("\n"))
        return np.concatenate([[0], np.searchsorted(self.starts, line_ends)])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Hash each window of words using prefix sums, so the cost is independent of its width."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes.view(np.uint64) * _powers(_ROLLING_BASE, len(hashes)),
        out=prefix_sums[1:],
    )
    inverse_powers = _powers(pow(_ROLLING_BASE, -1, 2**64), len(hashes))[starts]
    return mix_bits(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers
    ).view(np.int64)


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return the distinct hashes of the `width`-word shingles in each list.

    A list shorter than `width` yields one shingle, and an empty list yields none.
    """
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    widths = np.repeat(np.minimum(words.lengths, width), counts)
    shingles = rolling_hashes(
        words.values, concat_ranges(words.offsets[:-1], counts), widths
    )
    return RaggedArray.of_lengths(shingles, counts).distinct()


def text_shingles(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the shingle set of each text."""
    return shingle_sets(Words(texts).hashes(), width).to_arrow()


def set_digests(sets: RaggedArray) -> pa.Array:
    """Return a 128-bit digest of each sorted set."""
    return pa.array(
        [xxhash.xxh3_128_digest(members.tobytes()) for members in sets], pa.binary()
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
