"""MinHash LSH banding for shingle sets, and MinHashes of sliding windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from careroster.llm.lists import RaggedArray, concat_ranges
from careroster.llm.words import rolling_hashes, mix_bits


class Banding(NamedTuple):
    """LSH parameters: two sets collide if all `rows` MinHashes match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float = 0.999, max_hashes: int = 64
    ) -> Banding:
        """Choose the banding that reaches `recall` at `similarity` with the fewest false positives."""
        candidates = [
            cls(bands, rows)
            for rows in range(1, max_hashes + 1)
            for bands in range(1, max_hashes // rows + 1)
        ]
        feasible = [
            banding
            for banding in candidates
            if banding.collision_chance(similarity) >= recall
        ]
        if not feasible:
            raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}.")
        similarity_grid = np.linspace(0, similarity, 101)
        return min(
            feasible,
            key=lambda banding: banding.collision_chance(similarity_grid).sum(),
        )

    def collision_chance(self, similarity):
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Compute one LSH bucket key per band for each set. All sets must be non-empty."""
        shingle_hashes = sets.values.astype(np.uint32)
        seeds = mix_bits(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        keys = np.empty((self.bands, len(sets)), np.uint64)
        for band_keys, band_seeds in zip(keys, seeds.reshape(self.bands, self.rows)):
            band_keys[:] = band_seeds[0]
            for multiplier in band_seeds.astype(np.uint32) | 1:
                min_hashes = np.minimum.reduceat(
                    shingle_hashes * multiplier, sets.offsets[:-1]
                )
                band_keys[:] = mix_bits(band_keys ^ min_hashes)
        return RaggedArray(
            keys.T.ravel().view(np.int64), self.bands * np.arange(len(sets) + 1)
        )


def window_min_hashes(
    words: RaggedArray, window: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the MinHash and start index of every sliding window of `window` words in each text.

    Shingles are two thirds of the window length. Identical windows have the same MinHash, as do
    most adjacent ones, so each text has few distinct MinHashes (winnowing).
    """
    shingle_width = max(1, 2 * window // 3)
    min_hashes = rolling_hashes(
        words.values,
        np.arange(max(len(words.values) - shingle_width + 1, 0)),
        shingle_width,
    )
    span = 1
    shingles_per_window = window - shingle_width + 1
    while span < shingles_per_window:
        step = min(span, shingles_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    window_counts = np.maximum(words.lengths - window + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    return (
        RaggedArray.of_lengths(min_hashes[window_starts], window_counts),
        window_starts,
    )
