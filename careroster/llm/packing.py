"""Best-fit decreasing bin packing of token pieces into training sequences, pairing large ones first.

At most two pieces longer than a third of the capacity fit into one sequence, so placing them is a
matching problem, which a greedy pass solves exactly. The smaller pieces are then assigned, longest
first, to the sequence with the least free space that fits them.

Pieces are hash-partitioned into pools of bounded size, each packed by one task. Every pool has the
length distribution of the whole corpus, so pooling wastes about one sequence per pool.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from careroster.llm.documents import unique_column_name
from careroster.llm.staging import stored
from careroster.llm.workers import ship_library

POOL_PIECES = 50_000


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` (contiguous from 0).

    Only lengths are sent to the packing tasks; other columns pass through. Equal lengths are
    placed in row order, and duplicate rows are placed separately. A row whose length is null,
    negative or above `capacity` is not packed and gets nulls. Sequence IDs are not consecutive.
    """
    ship_library(pieces_df.sparkSession)
    row_id_col = unique_column_name(pieces_df, "number")
    unplaced_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = stored(
        "pieces", unplaced_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    num_pools = max(1, math.ceil(indexed_df.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(row_id_col)
        sequence_indices, offsets = place(pool["length"].to_numpy(), capacity)
        sequence_ids = sequence_indices + (pool["pool"][0].as_py() << 32)
        return pa.table(
            {
                row_id_col: pool[row_id_col],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    placements_df = (
        indexed_df.where(col("length").between(0, capacity))
        .select(
            row_id_col,
            "length",
            pmod(xxhash64(row_id_col), lit(num_pools)).alias("pool"),
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{row_id_col} long, sequence_id long, offset long")
    )
    return indexed_df.join(placements_df, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece in one pool."""
    sizes = lengths.tolist()
    longest_first = np.argsort(-lengths, kind="stable").tolist()
    num_large = int((3 * lengths > capacity).sum())
    sequences = _pair_large_pieces(longest_first[:num_large], sizes, capacity)
    _best_fit_small_pieces(longest_first[num_large:], sizes, capacity, sequences)

    sequence_indices, offsets = np.zeros((2, len(sizes)), np.int64)
    for sequence_index, sequence in enumerate(sequences):
        offset = 0
        for piece in sequence:
            sequence_indices[piece], offsets[piece] = sequence_index, offset
            offset += sizes[piece]
    return sequence_indices, offsets


def _pair_large_pieces(
    longest_first: list[int], sizes: list[int], capacity: int
) -> list[list[int]]:
    """Pair each piece with the longest unpaired one that fits, which yields a maximum matching."""
    pending = deque(longest_first)
    candidates = []
    sequences = []
    while pending or candidates:
        piece = pending.popleft() if pending else candidates.pop()
        while pending and sizes[pending[-1]] + sizes[piece] <= capacity:
            candidates.append(pending.pop())
        sequences.append([piece, candidates.pop()] if candidates else [piece])
    return sequences


def _best_fit_small_pieces(
    longest_first: list[int],
    sizes: list[int],
    capacity: int,
    sequences: list[list[int]],
) -> None:
    """Add each piece to its best-fit sequence, starting a new sequence if none has room."""
    space_index = _FreeSpaceIndex(capacity)
    for sequence in sequences:
        space_index.add(capacity - sum(sizes[piece] for piece in sequence), sequence)
    for piece in longest_first:
        if not space_index.can_take(sizes[piece]):
            sequences.append([])
            space_index.add(capacity, sequences[-1])
        free_space, sequence = space_index.pop_tightest(sizes[piece])
        sequence.append(piece)
        space_index.add(free_space - sizes[piece], sequence)


class _FreeSpaceIndex:
    """Sequences bucketed by free space, with a bitmask of the non-empty buckets."""

    def __init__(self, capacity: int):
        self._sequences: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
        self._present = 0

    def add(self, free_space: int, sequence: list[int]) -> None:
        self._sequences[free_space].append(sequence)
        self._present |= 1 << free_space

    def can_take(self, size: int) -> bool:
        return self._present.bit_length() > size

    def pop_tightest(self, size: int) -> tuple[int, list[int]]:
        candidate_mask = self._present >> size
        free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
        sequence = self._sequences[free_space].pop()
        if not self._sequences[free_space]:
            self._present ^= 1 << free_space
        return free_space, sequence
