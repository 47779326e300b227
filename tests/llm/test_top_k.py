import math
import random
from itertools import combinations

import numpy as np

from rinkline.llm.cover_tree import (
    BASE,
    HIGHEST,
    LOWEST,
    CoverTree,
    DualTreeSearch,
    inner_products,
)
from rinkline.llm.top_k import JointIndex, quantize, top_k
from tests.llm.made_up import collect_sorted, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count, seed):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(12, 6))[rng.integers(12, size=count)] + 0.02 * rng.normal(
        size=(count, 6)
    )


def brute_force_top_k(vectors: dict, query_ids, k):
    rows = []
    for query_id in sorted(query_ids):
        scores = (
            (
                -sum(x * y for x, y in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def test_search_over_many_blocks_matches_brute_force(spark):
    invalid_vectors = [None, [1.0, None], [math.nan] * 6, [math.inf] * 6]
    valid_vectors = [
        *make_clustered_vectors(900, 1).tolist(),
        *[[0.5] * 6] * 400,
        *[[0.0] * 6] * 12,
        *[[-3.0, 1.0], []] * 6,
        [1e6] * 6,
    ]
    vectors = (
        random.Random(1).sample(valid_vectors, len(valid_vectors)) + invalid_vectors * 7
    )
    rows = list(enumerate(vectors))
    vectors_df = table(spark, [*rows, *rows[:30], (None, [9.0] * 6)], VECTORS_SCHEMA)
    vectors_df = vectors_df.withColumn("embedding", quantize("embedding", 16))
    quantized_vectors = {
        vec_id: [math.floor(16 * x) for x in vector]
        for vec_id, vector in rows[: len(valid_vectors)]
    }
    expected = brute_force_top_k(quantized_vectors, range(0, len(valid_vectors), 7), 5)
    assert (
        collect_sorted(
            top_k(vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, block_rows=60)
        )
        == expected
    )


def test_prunes_distant_cells_and_inner_blocks(spark):
    rng = np.random.default_rng(4)
    noise_std = 40 * rng.random((2400, 1)) ** 3
    noise_std[::12] = 1
    points = np.rint(
        1000 * np.eye(6)[rng.integers(6, size=2400)]
        + noise_std * rng.normal(size=(2400, 6))
    )
    vectors = dict(enumerate(points.astype(int).tolist()))
    vectors_df = table(spark, list(vectors.items()), "id long, vector array<long>")
    queries_df = vectors_df.filter("id % 12 = 0")

    index = JointIndex.over(queries_df, vectors_df, 3, block_rows=50, max_cells=6)
    lower_bounds_df = index.first_floors()
    blocks = (
        index.trees.filter("NOT is_query").select("block", "cell", "reach").collect()
    )
    assert [block[1:] for block in sorted(blocks)] == sorted(
        block[1:] for block in blocks
    )
    candidate_cells = lower_bounds_df.selectExpr("inline(cells)").collect()
    assert len(candidate_cells) == lower_bounds_df.count() == 6
    assert sum(
        cell.last_block - cell.first_block + 1 for cell in candidate_cells
    ) == len(blocks)
    assert index.open_pairs(lower_bounds_df).count() < len(blocks)

    result_df = top_k(
        queries_df,
        vectors_df,
        3,
        block_rows=50,
        max_cells=6,
        id_column="id",
        vector_column="vector",
    )
    assert collect_sorted(result_df) == brute_force_top_k(
        vectors, range(0, 2400, 12), 3
    )


def test_returns_no_rows_for_empty_queries_or_data(spark):
    vectors_df = table(
        spark, [(1, [2]), (2, [-3])], "vec_id long, embedding array<int>"
    )
    for result_df in (
        top_k(vectors_df.limit(0), vectors_df, 5),
        top_k(vectors_df, vectors_df.limit(0), 5),
    ):
        assert result_df.isEmpty()
        assert result_df.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "bigint"),
        ]


def test_fewer_candidates_than_k(spark):
    vectors_df = table(
        spark, [(1, [2]), (2, [-3]), (3, [-3])], "vec_id long, embedding array<int>"
    )
    assert collect_sorted(top_k(vectors_df.filter("vec_id = 1"), vectors_df, 5)) == [
        (1, 1, 2, -6),
        (1, 2, 3, -6),
    ]


def test_cover_tree_satisfies_invariants_and_prunes_search():
    points = np.floor(256 * make_clustered_vectors(3000, 2)).astype(np.int64)
    data_tree = CoverTree.over(np.arange(3000), points)
    query_tree = CoverTree.over(np.arange(150), points[:150])
    centres = data_tree.centres()
    for node, (start, end) in enumerate(data_tree.ranges):
        assert (
            np.linalg.norm(data_tree.points[start:end] - centres[node], axis=1).max()
            <= data_tree.radii[node] + 1e-9
        )
        children, max_child_radius = (
            range(*data_tree.children[node]),
            data_tree.radii[node] / BASE,
        )
        assert all(data_tree.radii[child] <= max_child_radius for child in children)
        assert all(
            np.linalg.norm(centres[a] - centres[b]) > max_child_radius
            for a, b in combinations(children, 2)
        )
        assert not children or (centres[children[0]] == centres[node]).all()
    search = DualTreeSearch(query_tree, [CoverTree.from_bytes(data_tree.to_bytes())], 3)
    expected = brute_force_top_k(dict(enumerate(points.tolist())), range(150), 3)
    assert search.results().T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]
    assert search.scored < 0.6 * 150 * 3000


def test_scores_from_earlier_trees_prune_later_trees():
    points = np.floor(256 * make_clustered_vectors(3000, 3)).astype(np.int64)
    query_tree = CoverTree.over(np.arange(600), points[:600])
    forest = [
        CoverTree.over(ids, points[ids]) for ids in np.array_split(np.arange(3000), 6)
    ]
    forest_search = DualTreeSearch(query_tree, forest, 3)
    expected = brute_force_top_k(dict(enumerate(points.tolist())), range(40), 3)
    assert forest_search.results().shape == (3, 600 * 3)
    assert forest_search.results().T[:120].tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]
    assert forest_search.scored < 0.6 * sum(
        DualTreeSearch(query_tree, [tree], 3).scored for tree in forest
    )


def test_inner_products_are_exact_beyond_double_precision():
    large_vectors = np.array([[3_000_000_001], [1 << 40], [-(1 << 40)]])
    assert inner_products(large_vectors[:1], large_vectors).tolist() == [
        [3_000_000_001**2, HIGHEST, LOWEST]
    ]
