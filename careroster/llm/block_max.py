"""Exact top-k sparse vector search with a block-max inverted index (Ding and Suel, SIGIR 2011).

The indexed vectors are partitioned into blocks. Each term's postings are stored per block, along
with their maximum weight. This gives an upper bound on the score of every vector in a block, so a
search scans blocks by descending bound and stops when no remaining block can reach the k-th score.
"""

from __future__ import annotations

import numpy as np

from careroster.llm.lists import RaggedArray, concat_ranges, is_run_start

BLOCK_VECTORS = 32
INITIAL_BLOCKS = 4

_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """An index of vectors with positive weights. It prunes best when similar vectors are adjacent.

    Args:
        terms: Each vector's distinct term IDs, all less than `width`.
        weights: The weight of each entry of `terms`.
    """

    def __init__(self, terms: RaggedArray, weights: np.ndarray, width: int):
        self._blocks = len(terms) // BLOCK_VECTORS + 1
        order = np.argsort(terms.values, kind="stable")
        blocks, self._places = np.divmod(terms.owners[order], BLOCK_VECTORS)
        self._weights = weights[order]
        # A cell is one term's postings in one block.
        starts = np.flatnonzero(
            is_run_start(terms.values[order] * self._blocks + blocks)
        )
        self._cell_starts = starts
        self._cell_sizes = np.diff(starts, append=len(order))
        self._cell_blocks = blocks[starts]
        self._cell_maxima = np.maximum.reduceat(self._weights, starts)
        self._first_cells = np.searchsorted(
            terms.values[order][starts], np.arange(width + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and scores of the top `k` vectors that share a term with the query.

        Ties are broken by the lower index.
        """
        counts = self._first_cells[terms + 1] - self._first_cells[terms]
        cells = concat_ranges(self._first_cells[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._cell_blocks[cells]
        bounds = np.bincount(
            blocks, query_weights * self._cell_maxima[cells], self._blocks
        )
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        step = INITIAL_BLOCKS
        while len(pending):
            batch_ids, batch_scores = self._score_blocks(
                pending[:step], cells, query_weights
            )
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[step:]
            step = 4 * step
            if len(ids) == k:
                pending = pending[bounds[pending] + _ROUNDING_TOLERANCE >= scores[-1]]
        return ids, scores

    def _score_blocks(
        self, blocks: np.ndarray, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block_ranks = np.full(self._blocks, -1)
        block_ranks[blocks] = np.arange(len(blocks))
        cell_ranks = block_ranks[self._cell_blocks[cells]]
        mask = cell_ranks >= 0
        sizes = self._cell_sizes[cells[mask]]
        postings = concat_ranges(self._cell_starts[cells[mask]], sizes)
        slots = (
            np.repeat(cell_ranks[mask] * BLOCK_VECTORS, sizes) + self._places[postings]
        )
        scores = np.bincount(
            slots, np.repeat(query_weights[mask], sizes) * self._weights[postings]
        )
        hits = np.flatnonzero(scores)
        return (
            blocks[hits // BLOCK_VECTORS] * BLOCK_VECTORS + hits % BLOCK_VECTORS,
            scores[hits],
        )
