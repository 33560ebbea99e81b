"""Verify all sets that share a blocking key without materializing the candidate pairs.

A key is a prefix token or a MinHash band. Keys can be heavily skewed (a third of all sets may share
one), so a self-join is avoided. Instead:

1. Each set's pivot is the most central set that it shares a key with. Sets with the same pivot form
   a bucket (the `shelf` column), and large buckets are split into chunks. Chunks are assigned to
   blocks of bounded size, and a task processes one block at a time.
2. Each set probes the blocks of the buckets that contain one of its keys, and is verified there. A
   bucket with many probes is replicated, and each replica (`turn`) gets a bounded share of them.

If only connected components are needed, every block is first searched locally, together with copies
of its pivots. The sets found connected to their pivot form a core bucket that its own members need
not probe. A cluster of near-duplicates therefore takes time linear in its size, not quadratic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from careroster.llm.lists import RaggedArray
from careroster.llm.set_index import SetBlock
from careroster.llm.staging import Scratch
from careroster.llm.workers import ship_library
from careroster.operators.components import connected_components
from careroster.operators.frames import union_all

BLOCK_TOKENS = 100_000

_Matches = Iterable[tuple[int, np.ndarray, np.ndarray]]


class CandidateMatcher:
    """Match sets that share a key and have a Jaccard similarity of at least `percent`.

    Args:
        sets: A materialized table of `set_id`, `size`, `tokens` and `held` (the token count).
        keys: Each set's keys as `set_id`, `size`, `key`, `centrality` (higher for a set that
            overlaps heavily with many others) and `reach` (the maximum size of a set that it can
            match through this key).
        index_cls: The `SetBlock` class used to verify candidates.
        block_tokens: The approximate number of tokens indexed per block. Does not affect results.
    """

    def __init__(
        self,
        scratch: Scratch,
        sets: DataFrame,
        keys: DataFrame,
        index_cls: type[SetBlock],
        percent: int,
        block_tokens: int = BLOCK_TOKENS,
    ):
        ship_library(scratch.spark)
        self._scratch = scratch
        self._sets = sets
        self._keys = keys
        self._index = partial(index_cls, percent=percent)
        self._block_tokens = block_tokens

    def pairs(self) -> DataFrame:
        """Return the distinct matching pairs as `set_id`, `other` and `overlap`."""
        bucketed = self._pivots().select("set_id", "held", col("pivot").alias("shelf"))
        bucketed = self._scratch.table(
            "placed", bucketed.withColumn("core", lit(False))
        )
        schema = "set_id long, other long, overlap long"
        return self._search(self._visits(bucketed), _all_edges, schema).distinct()

    def groups(self) -> DataFrame:
        """Return the connected component `root` of each matched, non-root `set_id`."""
        materialize = self._scratch.table
        schema = "set_id long, other long, held long, pivot long, core boolean"
        local_edges = materialize(
            "at-home", self._search(self._homes(), _spanning_edges, schema)
        )
        bucket = (2 * col("pivot") + col("core").cast("int")).alias("shelf")
        bucketed = local_edges.where(col("pivot") >= 0).select(
            "set_id", "held", "core", bucket
        )
        probe_edges = materialize(
            "abroad", self._search(self._visits(bucketed), _spanning_edges, schema)
        )
        edges = union_all([local_edges, probe_edges]).select("set_id", "other")
        return connected_components(edges).withColumnRenamed("node", "set_id")

    @property
    def _listed_keys(self) -> DataFrame:
        """The indexed keys, through which a set can be matched by one at least as large."""
        return self._keys.where(col("reach") >= col("size"))

    def _pivots(self) -> DataFrame:
        most_central = F.max(struct("centrality", "set_id")).alias("hub")
        hubs = self._scratch.table(
            "hubs", self._listed_keys.groupBy("key").agg(most_central)
        )
        hubs_by_set = self._keys.join(hubs, "key").groupBy("set_id")
        pivots = hubs_by_set.agg(F.max("hub")["set_id"].alias("pivot"))
        return pivots.join(self._sets.select("set_id", "held"), "set_id")

    def _homes(self) -> DataFrame:
        """Assign each set to its block and replicate each pivot to all blocks of its bucket."""
        bucketed = self._scratch.table(
            "placed", self._pivots().withColumn("shelf", col("pivot"))
        )
        members = self._seating(bucketed).hosts(bucketed)
        pivot_replicas = members.select("block", col("pivot").alias("set_id"))
        assignments = union_all(
            [members.select("block", "set_id", "pivot"), pivot_replicas]
        )
        return assignments.withColumns({"shelved": lit(True), "probing": lit(True)})

    def _visits(self, bucketed: DataFrame) -> DataFrame:
        """Assign each set as a probe to the blocks that may hold a match of equal or smaller size.

        The result also includes the indexed sets of those blocks.
        """
        materialize = self._scratch.table
        size = col("size")
        bounds = self._listed_keys.join(bucketed, "set_id").groupBy("key", "shelf")
        bounds = bounds.agg(
            F.min("size").alias("smallest"), F.max("reach").alias("farthest")
        )
        core_bucket = when(col("core"), col("shelf")).alias("settled")
        probes = (
            self._keys.join(bucketed.select("set_id", "held", core_bucket), "set_id")
            .join(materialize("offers", bounds), "key")
            .where(
                (col("smallest") <= least(size, "reach")) & (col("farthest") >= size)
            )
            .where(~col("settled").eqNullSafe(col("shelf")))
        )
        probes = materialize(
            "visits", probes.select("set_id", "held", "shelf").distinct()
        )
        layout = self._seating(bucketed, probes)
        true_lit = lit(True)
        build_side = layout.hosts(bucketed).select(
            "block", "set_id", true_lit.alias("shelved")
        )
        probe_side = layout.visitors(probes).select(
            "block", "set_id", true_lit.alias("probing")
        )
        return union_all([build_side, probe_side]).withColumn(
            "pivot", lit(None).cast("long")
        )

    def _seating(
        self, bucketed: DataFrame, probes: DataFrame | None = None
    ) -> _BlockLayout:
        """Compute the block layout for all buckets, or only probed ones if `probes` is given."""
        splits = least(ceil(F.sum("held") / self._block_tokens), count("*"))
        buckets = bucketed.groupBy("shelf").agg(
            splits.alias("chunks"), F.sum("held").alias("own")
        )
        if probes is None:
            buckets = buckets.withColumns({"turns": lit(1), "visiting": lit(0)})
        else:
            probe_aggs = splits.alias("turns"), F.sum("held").alias("visiting")
            buckets = buckets.join(probes.groupBy("shelf").agg(*probe_aggs), "shelf")
        buckets = self._scratch.table("shelves", buckets)
        tokens = col("own") * col("turns") + col("visiting") * col("chunks")
        total_tokens = buckets.agg(F.sum(tokens)).first()[0] or 1
        return _BlockLayout(buckets, math.ceil(total_tokens / self._block_tokens))

    def _search(self, assignments: DataFrame, build_edges, schema: str) -> DataFrame:
        assignments = assignments.groupBy("set_id", "block").agg(
            coalesce(F.max("pivot"), lit(-1)).alias("pivot"),
            *(
                coalesce(F.max(role), lit(False)).alias(role)
                for role in ("shelved", "probing")
            ),
        )
        build_index = self._index

        def search_block(rows: pa.Table) -> pa.Table:
            # Keep sets with the same pivot adjacent so each probe can reuse the previous results.
            rows = rows.sort_by([("pivot", "ascending"), ("set_id", "ascending")])
            tokens = RaggedArray.from_arrow(rows["tokens"])
            is_probe = rows["probing"].to_numpy()
            block = build_index(
                rows["size"].to_numpy(), tokens, rows["shelved"].to_numpy()
            )
            return build_edges(rows, block.matches(np.flatnonzero(is_probe)))

        joined = assignments.join(
            self._sets.select("set_id", "size", "held", "tokens"), "set_id"
        )
        return joined.groupBy("block").applyInArrow(search_block, schema)


class _BlockLayout(NamedTuple):
    """Per-bucket counts of `chunks` and replicas (`turns`), and the total number of blocks."""

    shelves: DataFrame
    blocks: int

    def hosts(self, bucketed: DataFrame) -> DataFrame:
        """Assign each indexed set to the `block` of its chunk in every replica of its bucket."""
        return self._seated(bucketed, _hash_bucket("chunks"), _explode_buckets("turns"))

    def visitors(self, probes: DataFrame) -> DataFrame:
        """Assign each probe to the `block` of every chunk in one replica of the probed bucket."""
        return self._seated(probes, _explode_buckets("chunks"), _hash_bucket("turns"))

    def _seated(self, df: DataFrame, chunk: Column, replica: Column) -> DataFrame:
        tiled = (
            df.join(self.shelves, "shelf")
            .withColumn("chunk", chunk)
            .withColumn("turn", replica)
        )
        first_block = pmod(xxhash64("shelf"), lit(self.blocks))
        tile = col("chunk") * col("turns") + col("turn")
        return tiled.withColumn("block", (first_block + tile) % self.blocks)


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("set_id"), col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _all_edges(rows: pa.Table, matches: _Matches) -> pa.Table:
    """Return edges from each probe to the matches that sort before it by size, then ID."""
    ids = rows["set_id"].to_numpy()
    sizes = rows["size"].to_numpy()
    rank = np.argsort(np.lexsort((ids, sizes)))
    edges = [np.zeros((3, 0), np.int64)]
    for probe, neighbors, overlaps in matches:
        probe_edges = np.stack(
            [np.full(len(neighbors), ids[probe]), ids[neighbors], overlaps]
        )
        edges.append(probe_edges[:, rank[neighbors] < rank[probe]])
    return pa.table(list(np.hstack(edges)), names=["set_id", "other", "overlap"])


def _spanning_edges(rows: pa.Table, matches: _Matches) -> pa.Table:
    """Return an edge from each set to the minimum ID of its connected component in this block.

    The `core` column indicates whether that component contains the set's pivot.
    """
    ids = rows["set_id"].to_numpy()
    pivots = rows["pivot"].to_numpy()
    labels = ids.copy()
    for probe, neighbors, _ in matches:
        labels_to_merge = np.append(labels[neighbors], labels[probe])
        if labels_to_merge.min() < labels_to_merge.max():
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    id_order = np.argsort(ids)
    pivot_rows = id_order[np.searchsorted(ids, pivots, sorter=id_order)]
    core = (pivots >= 0) & (labels[pivot_rows] == labels)
    counts = rows["held"].to_numpy().astype(np.int64)
    return pa.table(
        {"set_id": ids, "other": labels, "held": counts, "pivot": pivots, "core": core}
    )
