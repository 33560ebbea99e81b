"""Connected components, by alternating large-star and small-star steps.

Implements the algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected
Components in MapReduce and Beyond" (SoCC 2014). Each step roughly halves the longest path and adds
no edges. Adjacency lists are never collected, and high-degree nodes are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, stack, when

from careroster.operators.frames import broadcast_if_few_rows, union_all
from careroster.operators.skew import enrich_by_key
from careroster.workspace import checkpoint_frame

# Above this many edges per unconverged node, converged stars are excluded from later iterations.
EDGES_PER_UNCONVERGED_NODE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the minimum node in its component.

    Roots themselves have no row. Every step is checkpointed, so executor loss recomputes only one.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    links = checkpoint_frame(links.where(col("node") != col("root")).distinct())
    converged = []
    while True:
        unconverged = checkpoint_frame(_find_unconverged_nodes(links))
        num_unconverged = unconverged.count()
        if not num_unconverged:
            return union_all([links, *converged])
        # Most components converge early. Split them off so only the rest are reprocessed.
        if num_unconverged * EDGES_PER_UNCONVERGED_NODE < links.count():
            stars, links = _split_converged_edges(
                links, broadcast_if_few_rows(unconverged, num_unconverged)
            )
            converged.append(stars)
        links = checkpoint_frame(_small_star(checkpoint_frame(_large_star(links))))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("center", "neighbor")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_agg = {"least": F.min(least("center", "neighbor"))}
    with_min = enrich_by_key(
        _symmetrize_edges(edges), ["center"], ["neighbor"], aggregates=min_agg
    )
    larger = with_min.where(col("neighbor") > col("center"))
    return larger.select(
        col("neighbor").alias("node"), col("least").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    with_min = enrich_by_key(
        edges, ["node"], ["root"], aggregates={"least": F.min("root")}
    )
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return with_min.select(node.alias("node"), col("least").alias("root")).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with degree > 1 and a smaller neighbor. If none, every component is a star."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy(col("center").alias("node"))
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbor") < col("center")).alias("has_lesser"),
        )
    )
    return nodes.where(col("has_lesser") & (col("degree") > 1)).select("node")


def _split_converged_edges(
    edges: DataFrame, unconverged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split edges into converged stars and those rooted at or next to an unconverged node."""
    unconverged_edges = edges.join(unconverged, "node", "left_semi")
    active_roots = checkpoint_frame(
        _symmetrize_edges(unconverged_edges)
        .select(col("center").alias("root"))
        .distinct()
    )
    active_roots = broadcast_if_few_rows(active_roots, active_roots.count())
    stars, remaining = (
        edges.join(active_roots, "root", how) for how in ("left_anti", "left_semi")
    )
    return stars, checkpoint_frame(remaining)
