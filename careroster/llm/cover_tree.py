"""Exact maximum inner product search between one block of queries and one block of vectors.

Both blocks are indexed by cover trees (Beygelzimer, Kakade and Langford, ICML 2006) that are
traversed together (Curtin and Ram, "Dual-tree Fast Exact Max-kernel Search", 2014). For nodes with
centers q, r and covering radii a, b, the score of any pair of their points is at most
`q.r + a|r| + b|q| + ab`. A pair of nodes is pruned if this upper bound is below the current k-th
best score of every query in the query node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from careroster.llm.lists import concat_ranges

SCALE_BASE = 1.3
LEAF_POINTS = 8
# Children up to this size are merged into shared leaves, since a bound costs as much as a score.
OUTLIER_POINTS = 3
SHARED_LEAF_POINTS = 32
LEAVES_PER_STEP = 32

_NO_SCORE = np.iinfo(np.int64).min
_ROUNDING_TOLERANCE = 1e-9


class CoverTree:
    """A cover tree over integer points. Node 0 is the root, and a node's points are contiguous.

    Attributes:
        points, ids: The rows in tree order.
        starts, sizes: Each node's range of rows. Its first row is its center.
        radii, norms: Each node's covering radius and the L2 norm of its center.
        first_child, children: Each node's first child index and child count (0 for a leaf).
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        coordinates = points.astype(np.float64)
        order = np.arange(len(points))
        nodes = [(0, len(points), False)]
        node_metadata = []
        for start, size, is_shared in nodes:
            members = order[start : start + size]
            radius = _distances_from_first(coordinates[members]).max()
            is_leaf = is_shared or size <= LEAF_POINTS or radius == 0
            balls, shared = (
                ([], []) if is_leaf else _split_node(coordinates, members, radius)
            )
            node_metadata.append((radius, len(nodes), len(balls) + len(shared)))
            for child_index, child_rows in enumerate(balls + shared):
                order[start : start + len(child_rows)] = child_rows
                nodes.append((start, len(child_rows), child_index >= len(balls)))
                start += len(child_rows)
        self.points = coordinates[order]
        self.ids = ids[order]
        self.starts, self.sizes, _ = np.array(nodes).T
        self.radii, self.first_child, self.children = map(np.array, zip(*node_metadata))
        self.norms = np.linalg.norm(self.points[self.starts], axis=1)

    def rows_of(self, node: int) -> slice:
        return slice(self.starts[node], self.starts[node] + self.sizes[node])

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.children[nodes])


def _distances_from_first(points: np.ndarray) -> np.ndarray:
    """Return each point's Euclidean distance from the first point."""
    offsets = points - points[0]
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _split_node(
    coordinates: np.ndarray, members: np.ndarray, radius: float
) -> tuple[list, list]:
    """Partition a node's points into balls at the next scale and shared leaves of outliers.

    Ball centers are separated by more than that scale.
    """
    scale = SCALE_BASE ** math.floor(math.log(radius, SCALE_BASE) - _ROUNDING_TOLERANCE)
    balls = []
    outliers = []
    points = coordinates[members]
    while len(members):
        covered = _distances_from_first(points) <= scale
        ball = members[covered]
        if len(ball) > OUTLIER_POINTS:
            balls.append(ball)
        else:
            outliers.extend(ball)
        members = members[~covered]
        points = points[~covered]
    starts = range(0, len(outliers), SHARED_LEAF_POINTS)
    return balls, [
        np.array(outliers[start : start + SHARED_LEAF_POINTS]) for start in starts
    ]


class DualTreeSearch:
    """Find each query's top `k` vectors, excluding its own ID and breaking ties by smaller ID.

    Attributes:
        scored_pairs: The number of leaf point pairs that were scored rather than pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        self._sure = np.full(len(queries.ids), _NO_SCORE)
        self.scored_pairs = 0
        max_score = (queries.norms[0] + queries.radii[0]) * (
            data.norms[0] + data.radii[0]
        )
        self._exact_type = np.float64 if max_score < 2**52 else np.int64

    def run(self) -> tuple[np.ndarray, ...]:
        """Run the search and return arrays of query IDs, vector IDs and scores."""
        results = list(self._descend(0, np.zeros(1, np.int64)))
        return tuple(map(np.concatenate, zip(*results)))

    def _descend(
        self, query_node: int, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Expand data nodes whose radius is at least the query node's, then descend that node."""
        queries, data = self._queries, self._data
        is_leaf = queries.children[query_node] == 0
        while True:
            center_scores, bounds = self._bounds(query_node, nodes)
            top_nodes = nodes[np.argsort(-center_scores)[: 4 * self._k]]
            self._make_sure(
                query_node, self._scores(query_node, data.starts[top_nodes])
            )
            is_candidate = bounds >= self._sure[queries.rows_of(query_node)].min()
            nodes = nodes[is_candidate]
            bounds = bounds[is_candidate]
            is_wider = is_leaf | (data.radii[nodes] >= queries.radii[query_node])
            should_expand = is_wider & (data.children[nodes] > 0)
            if not should_expand.any():
                break
            nodes = np.concatenate(
                [nodes[~should_expand], data.children_of(nodes[should_expand])]
            )
        if is_leaf:
            best_first = np.argsort(-bounds)
            yield self._search_leaves(query_node, nodes[best_first], bounds[best_first])
        for child in queries.children_of(np.array([query_node])):
            yield from self._descend(child, nodes)

    def _bounds(
        self, query_node: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the center score and score upper bound for a query node and each data node."""
        queries, data = self._queries, self._data
        scores = (
            data.points[data.starts[nodes]] @ queries.points[queries.starts[query_node]]
        )
        norm = queries.norms[query_node]
        radius = queries.radii[query_node]
        norm_bound = (norm + radius) * (data.norms[nodes] + data.radii[nodes])
        return (
            scores,
            scores + norm_bound * (1 + _ROUNDING_TOLERANCE) - norm * data.norms[nodes],
        )

    def _scores(self, query_node: int, rows: np.ndarray) -> np.ndarray:
        query_rows = self._queries.rows_of(query_node)
        query_points = self._queries.points[query_rows].astype(
            self._exact_type, copy=False
        )
        data_points = self._data.points[rows].astype(self._exact_type, copy=False)
        scores = (query_points @ data_points.T).astype(np.int64)
        scores[self._queries.ids[query_rows, None] == self._data.ids[rows]] = _NO_SCORE
        return scores

    def _make_sure(self, query_node: int, scores: np.ndarray) -> None:
        """Raise each query's pruning threshold to its k-th best score in `scores`, if higher.

        The scores must come from distinct vectors.
        """
        if scores.shape[1] >= self._k:
            thresholds = self._sure[self._queries.rows_of(query_node)]
            np.maximum(
                thresholds, np.partition(scores, -self._k)[:, -self._k], out=thresholds
            )

    def _search_leaves(
        self, query_node: int, leaves: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score leaves by descending upper bound until the remaining ones can be pruned."""
        data = self._data
        query_rows = self._queries.rows_of(query_node)
        thresholds = self._sure[query_rows]
        ids = np.zeros(0, np.int64)
        scores = np.zeros((len(thresholds), 0), np.int64)
        for start in range(0, len(leaves), LEAVES_PER_STEP):
            batch = slice(start, start + LEAVES_PER_STEP)
            candidate_leaves = leaves[batch][bounds[batch] >= thresholds.min()]
            if not len(candidate_leaves):
                break
            rows = concat_ranges(
                data.starts[candidate_leaves], data.sizes[candidate_leaves]
            )
            self.scored_pairs += len(thresholds) * len(rows)
            ids = np.concatenate([ids, data.ids[rows]])
            scores = np.hstack([scores, self._scores(query_node, rows)])
            self._make_sure(query_node, scores)
            is_candidate = (scores >= thresholds[:, None]).any(axis=0)
            ids = ids[is_candidate]
            scores = scores[:, is_candidate]
        top_k = np.lexsort((np.broadcast_to(ids, scores.shape), ~scores))[:, : self._k]
        top_scores = np.take_along_axis(scores, top_k, axis=1)
        is_valid = top_scores > _NO_SCORE
        query_ids = np.broadcast_to(self._queries.ids[query_rows, None], top_k.shape)
        return query_ids[is_valid], ids[top_k][is_valid], top_scores[is_valid]
