"""Exact Jaccard search in one block of sets, with skipping at the index and the answer level.

The method is that of Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (VLDB 2017). A set is given by its size and its tokens. Tokens that no other set
has may be left out, as they only count towards the size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from careroster.llm.lists import RaggedArray, concat_ranges, is_run_start


def reach(size, remaining, percent: int):
    """The largest set that a set can match with only its `remaining` last tokens, times `percent`.

    Works on arrays and on columns alike.
    """
    return remaining * (100 + percent) - size * percent


class SetBlock:
    """The sets that meet in one task. Any of them can be looked up among those that are shelved."""

    def __init__(
        self, sizes: np.ndarray, tokens: RaggedArray, shelved: np.ndarray, percent: int
    ):
        distinct, numbers = np.unique(tokens.values, return_inverse=True)
        self.sizes = sizes
        self.shelved = shelved
        self.percent = percent
        self.tokens = RaggedArray(numbers, tokens.offsets)
        self.width = len(distinct)

    def matches(
        self, probes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each probing set with the shelved sets that are similar to it, and their overlaps."""
        everything = np.arange(len(self.sizes))
        for probe in probes:
            yield self._verified(probe, everything, self._overlaps(self.tokens[probe]))

    @cached_property
    def _holders(self) -> RaggedArray:
        listed = self.shelved[self.tokens.owners]
        return RaggedArray.grouped(
            self.tokens.owners[listed], self.tokens.values[listed], self.width
        )

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """How many of the tokens each shelved set has."""
        return np.bincount(self._holders.take(tokens).values, minlength=len(self.sizes))

    def _is_similar(self, one: int, others, overlaps):
        return 100 * overlaps >= self.percent * (
            self.sizes[one] + self.sizes[others] - overlaps
        )

    def _verified(
        self, probe: int, others: np.ndarray, overlaps: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        similar = self._is_similar(probe, others, overlaps)
        return probe, others[similar], overlaps[similar]


class SkippingIndex(SetBlock):
    """A block whose sets list their tokens in one global order, rarest first.

    Index level: a token's list holds the shelved sets that have it in their prefix, in runs of one
    size, each sorted by the token's position. A probe skips the runs of unfit sizes, and the rest
    of a run from the first position that leaves too few tokens.

    Answer level: a probe that is similar to an earlier one takes that one's overlaps with all
    shelved sets, and corrects them by the lists of the few tokens in which the two differ.

    Attributes:
        derived: How many probes were answered from an earlier one.
    """

    def __init__(
        self, sizes: np.ndarray, tokens: RaggedArray, shelved: np.ndarray, percent: int
    ):
        super().__init__(sizes, tokens, shelved, percent)
        owners = self.tokens.owners
        remaining = self.tokens.offsets[owners + 1] - np.arange(len(owners))
        self._reaches = RaggedArray(
            reach(sizes[owners], remaining, percent) // percent, tokens.offsets
        )
        entries = np.flatnonzero(
            shelved[owners] & (self._reaches.values >= sizes[owners])
        )

        self._stride = sizes.max() + 1
        run_keys = self.tokens.values[entries] * self._stride + sizes[owners[entries]]
        order = np.lexsort((-remaining[entries], run_keys))
        entries = entries[order]
        run_keys = run_keys[order]
        is_first = is_run_start(run_keys)
        self._run_keys = run_keys[is_first]
        self._run_starts = np.flatnonzero(is_first)
        self._entry_keys = np.cumsum(is_first) * self._stride - remaining[entries]
        self._entry_sets = owners[entries]
        self._marks = np.zeros(self.width, bool)
        self.derived = 0

    def matches(
        self, probes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        everything = np.arange(len(self.sizes))
        base = None
        base_overlaps = None
        for probe in probes:
            own = self.tokens[probe]
            in_base = None if base is None else self._held_by(base, own)
            if base is None or not self._is_similar(
                probe, base, np.count_nonzero(in_base)
            ):
                base, base_overlaps = probe, None
                yield self._searched(probe)
                continue
            theirs = self.tokens[base]
            if base_overlaps is None:
                base_overlaps = self._overlaps(theirs)
            gained = own[~in_base]
            lost = theirs[~self._held_by(probe, theirs)]
            overlaps = base_overlaps + self._overlaps(gained) - self._overlaps(lost)
            self.derived += 1
            yield self._verified(probe, everything, overlaps)

    def candidates(self, probe: int) -> np.ndarray:
        """The shelved sets, none larger than the probe, that pass the size and position filters."""
        size = self.sizes[probe]
        smallest = -(-size * self.percent // 100)
        in_prefix = self._reaches[probe] >= smallest
        lists = self.tokens[probe][in_prefix] * self._stride
        largest = np.minimum(self._reaches[probe][in_prefix], size)
        first = np.searchsorted(self._run_keys, lists + smallest)
        runs = concat_ranges(
            first, np.searchsorted(self._run_keys, lists + largest, "right") - first
        )

        both = size + self._run_keys[runs] % self._stride
        needed = -(-both * self.percent // (100 + self.percent))
        stops = np.searchsorted(
            self._entry_keys, (runs + 1) * self._stride - needed, "right"
        )
        starts = self._run_starts[runs]
        return np.flatnonzero(
            np.bincount(self._entry_sets[concat_ranges(starts, stops - starts)])
        )

    def _searched(self, probe: int) -> tuple[int, np.ndarray, np.ndarray]:
        candidates = self.candidates(probe)
        theirs = self.tokens.take(candidates)
        overlaps = theirs.where(self._held_by(probe, theirs.values)).lengths
        return self._verified(probe, candidates, overlaps)

    def _held_by(self, holder: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self.tokens[holder]] = True
        held = self._marks[tokens]
        self._marks[self.tokens[holder]] = False
        return held
