import math

import numpy as np
import pytest

from careroster.llm.cover_tree import CoverTree, DualTreeSearch
from careroster.llm.queries import nearest_embeddings
from careroster.llm.statements import NEAREST_EMBEDDINGS_SQL
from careroster.llm.vector_search import quantize_embeddings, top_inner_products
from tests.llm.corpus import run_sql, with_clashing_columns
from tests.support import to_multiset

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        candidates = [
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        ]
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def search_block(points, every, k=5):
    ids = np.random.default_rng(0).permutation(len(points))
    search = DualTreeSearch(
        CoverTree(points[::every], ids[::every]), CoverTree(points, ids), k
    )
    rows = list(zip(ids.tolist(), points.tolist()))
    expected = [
        (query_id, *neighbor)
        for query_id, _, *neighbor in brute_force_top_k(rows[::every], rows, k)
    ]
    assert sorted(zip(*(column.tolist() for column in search.run()))) == sorted(
        expected
    )
    return search


@pytest.mark.parametrize(
    "width, spread", [(1, 1000), (3, 2), (8, 300), (64, 100), (4, 10**9)]
)
def test_block_search_matches_brute_force(width, spread):
    search_block(
        np.random.default_rng(width).integers(-spread, spread, (500, width)), every=4
    )


def test_prunes_most_pairs_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centers = rng.integers(-1000, 1000, (20, 8))
    points = centers[rng.integers(20, size=2000)] + rng.integers(-20, 20, (2000, 8))
    assert search_block(points, every=10).scored_pairs < 0.2 * 200 * 2000


def test_every_node_covers_its_points():
    tree = CoverTree(np.random.default_rng(2).integers(0, 50, (800, 3)), np.arange(800))
    assert (
        sorted(tree.ids) == list(range(800))
        and tree.sizes[tree.children == 0].sum() == 800
    )
    for node, radius in enumerate(tree.radii):
        points = tree.points[tree.rows_of(node)]
        assert np.linalg.norm(points - points[0], axis=1).max() == pytest.approx(radius)


def test_tiled_search_matches_brute_force_on_edge_case_rows(spark):
    rng = np.random.default_rng(3)
    valid_rows = [
        (n, rng.normal(size=4).tolist() if n % 3 else [1.0] * 4)
        for n in range(-20, 130)
    ]
    valid_rows += [
        (200, []),
        (205, [0.0] * 4),
        (210, [-0.0001]),
        (211, [9.0] * 6),
        (211, [9.0] * 6),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [1e30],
    ]
    rows = [
        *valid_rows,
        (None, [1.0]),
        *((300 + 5 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    vectors_df = with_clashing_columns(
        quantize_embeddings(spark.createDataFrame(rows, SCHEMA))
    )

    actual_df = top_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 10, block_rows=16
    )
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    assert to_multiset(actual_df) == to_multiset(
        brute_force_top_k([row for row in quantized if row[0] % 5 == 0], quantized, 10)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_neighbors_when_fewer_than_k(spark, count):
    vectors_df = quantize_embeddings(
        spark.createDataFrame([(n, [1.0]) for n in range(count)], SCHEMA)
    )
    assert top_inner_products(vectors_df, vectors_df).count() == count * (count - 1)


def test_nearest_embeddings_matches_sql_on_sample_data(spark, sample_dir):
    actual_df = nearest_embeddings(spark, sample_dir)
    assert to_multiset(actual_df) == to_multiset(
        run_sql(sample_dir, NEAREST_EMBEDDINGS_SQL)
    )
