"""Exact top-k inner product search for a set of queries against all vectors.

Queries and vectors are hash-partitioned by id into blocks of bounded size, so duplicate vectors do
not cause skew. A dual-tree search runs on every pair of query and vector blocks and returns only
`k` rows per query. Nothing is broadcast, so both sides can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from careroster.llm.cover_tree import CoverTree, DualTreeSearch
from careroster.llm.lists import RaggedArray
from careroster.llm.workers import ship_library

BLOCK_ROWS = 8192

# Below this squared norm, the inner product of two vectors is guaranteed to fit in 64 bits.
_MAX_SQUARED_NORM = 9e18
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_embeddings(
    embeddings: DataFrame, scale: int = 1024, column: str = "embedding"
) -> DataFrame:
    """Quantize valid embeddings as floor(scale * x), returning `vec_id` and an integer `vector`.

    A row is dropped if its id or vector is null, if any component is null or non-finite, or if the
    vector's norm is large enough that its scores could overflow 64 bits.
    """
    scaled = transform(column, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.where(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs use the output schema of `quantize_embeddings`; other columns are ignored. Ties go
    to the smaller `vec_id`, and a query never matches its own id. Shorter vectors are zero-padded.
    Duplicate vector rows each count as a separate match. Queries that share an id are deduplicated
    to the lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ship_library(vectors.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    num_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_data_blocks = max(1, math.ceil(vectors.count() / block_rows))

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not data_table.num_rows:
            return _MATCH_SCHEMA.empty_table()
        search = DualTreeSearch(*_build_trees(query_table, data_table), k)
        return pa.table(list(search.run()), schema=_MATCH_SCHEMA)

    def group_by_tile(df: DataFrame, query_block: Column, data_block: Column):
        tile_keys = query_block.alias("query_block"), data_block.alias("data_block")
        rows = df.select(
            col("vec_id").alias("id"), col("vector").alias("point"), *tile_keys
        )
        return rows.groupBy("query_block", "data_block")

    matches = (
        group_by_tile(
            queries, _hash_block(num_query_blocks), _explode_blocks(num_data_blocks)
        )
        .cogroup(
            group_by_tile(
                vectors, _explode_blocks(num_query_blocks), _hash_block(num_data_blocks)
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _hash_block(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _build_trees(*tables: pa.Table) -> list[CoverTree]:
    vectors_by_table = [RaggedArray.from_arrow(table["point"]) for table in tables]
    num_dims = max(vectors.lengths.max() for vectors in vectors_by_table)
    trees = []
    for table, vectors in zip(tables, vectors_by_table):
        points = np.zeros((len(vectors), num_dims), np.int64)
        points[np.arange(num_dims) < vectors.lengths[:, None]] = vectors.values
        trees.append(CoverTree(points, table["id"].to_numpy().astype(np.int64)))
    return trees
