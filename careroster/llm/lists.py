"""Ragged arrays stored as flat values and offsets for vectorized NumPy operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists of numbers, where list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def grouped(
        cls, values: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> RaggedArray:
        """Build one list per group ID below `num_groups`, preserving the order of its values."""
        order = np.argsort(group_ids, kind="stable")
        return cls.of_lengths(
            values[order], np.bincount(group_ids, minlength=num_groups)
        )

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    def to_arrow(self, values: pa.Array | np.ndarray | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, optionally applying the same offsets to other `values`."""
        values = self.values if values is None else values
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, keeping every list even if it becomes empty."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list's distinct values in ascending order, and their counts in that list."""
        sorted_lists = RaggedArray(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        is_first = is_run_start(sorted_lists.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_lists.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def distinct(self) -> RaggedArray:
        """Return each list's distinct values in ascending order."""
        return self.counted()[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
