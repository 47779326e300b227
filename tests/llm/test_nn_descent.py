import math
from dataclasses import replace

import numpy as np
import pytest

from rinkline.llm.nn_descent import (
    LINK_SCORE,
    NNDescentConfig,
    _ComparisonKernels,
    _NNDescentSearch,
    near_duplicates,
)
from tests.llm.made_up import find_connected_components, collect_sorted, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(cluster_sizes, noise_std, seed):
    rng = np.random.default_rng(seed)
    centres = np.repeat(
        rng.normal(size=(len(cluster_sizes), 24)), cluster_sizes, axis=0
    )
    return rng.permutation(
        centres + noise_std * rng.normal(size=centres.shape)
    ).tolist()


def brute_force(rows):
    unit_vectors = {}
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            unit_vectors[vec_id] = (
                np.pad(vector, (0, 64 - len(vector))) / math.hypot(*vector),
                label,
            )
    neighbours = {vec_id: set() for vec_id, _, _ in rows}
    for a, (left, label) in unit_vectors.items():
        neighbours[a] = {
            b
            for b, (right, other_label) in unit_vectors.items()
            if a != b and label == other_label and left @ right >= 0.98
        }
    component_ids = find_connected_components(neighbours)
    return [
        (
            vec_id,
            len(neighbours[vec_id]),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in sorted(neighbours)
    ]


def test_links_match_brute_force_with_saturated_and_overflowing_neighbour_lists(spark):
    vectors = make_clustered_vectors([120, 14, 7, 3, *[2] * 20, *[1] * 150], 0.09, 1)
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [1.0, None],
        [math.nan] * 24,
        [math.inf] * 24,
        [1e200, 1e200],
        [2.0, 2.0, 0.0],
    ]
    labelled = [
        (vector, 1) for vector in [*vectors, *[vectors[0]] * 90, *edge_cases * 2]
    ]
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            [*labelled, *[(vectors[0], 2), (vectors[0], None)] * 2], -3
        )
    ]
    input_df = table(spark, [*rows, *rows[:10], (None, vectors[0], 1)], VECTORS_SCHEMA)
    config = NNDescentConfig(neighbours=2, max_neighbours=16, window=32, tile_rows=40)
    actual = collect_sorted(
        near_duplicates(input_df, settings=config, label_column="label")
    )
    assert actual == [(*row, 1.0) for row in brute_force(rows)]


def test_only_outliers_of_dense_cluster_are_compared_exhaustively(spark, monkeypatch):
    compared_rows = spark.sparkContext.accumulator(0)
    original_count = _ComparisonKernels.count_in_tile
    monkeypatch.setattr(
        _ComparisonKernels,
        "count_in_tile",
        lambda self, tile: compared_rows.add(len(tile)) or original_count(self, tile),
    )
    rng = np.random.default_rng(3)
    noise_std = np.repeat([0.03, 0.14], [580, 20])[:, None]
    vectors = rng.permutation(
        np.ones(24) + noise_std * rng.normal(size=(600, 24))
    ).tolist()
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors + vectors[:30])]
    config = NNDescentConfig(neighbours=4, max_neighbours=8, max_rounds=2, tile_rows=25)
    actual = collect_sorted(
        near_duplicates(table(spark, rows, VECTORS_SCHEMA), settings=config)
    )
    assert actual == [(*row, 1.0) for row in brute_force(rows)]
    assert 600 <= compared_rows.value < 1200


@pytest.mark.parametrize("meeting", ["meet_in_order", "meet_in_circles"])
def test_blocks_have_bounded_size_and_no_duplicate_vectors(spark, monkeypatch, meeting):
    vector_count, assignment_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    original_kernel = getattr(_ComparisonKernels, meeting)
    config = NNDescentConfig(window=16, block_values=24 * 200, max_rounds=1)

    def instrumented_kernel(self, block):
        block_assignments = sum(map(len, block["seats"].to_pylist()))
        assert len(block["id"].unique()) == len(block)
        assert block_assignments <= 200 + 2 * config.max_neighbours
        vector_count.add(len(block))
        assignment_count.add(block_assignments)
        return original_kernel(self, block)

    monkeypatch.setattr(_ComparisonKernels, meeting, instrumented_kernel)
    labelled = [
        (vector, label)
        for label in range(40)
        for vector in make_clustered_vectors([9, 3, 2, *[1] * 16], 0.05, label)
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    actual = collect_sorted(
        near_duplicates(
            table(spark, rows, VECTORS_SCHEMA), settings=config, label_column="label"
        )
    )
    assert actual == [(*row, 1.0) for row in brute_force(rows)]
    assert len(rows) <= vector_count.value < assignment_count.value / 2


def make_vectors_on_circle(angles, noise_std, seed):
    """Generate vectors at the given multiples of the threshold angle, with out-of-plane Gaussian noise."""
    angles = np.array(angles) * math.acos(0.98)
    noise = noise_std * np.random.default_rng(seed).normal(size=(len(angles), 6))
    return np.column_stack([np.cos(angles), np.sin(angles), noise]).tolist()


def test_large_clusters_joined_by_one_link_form_one_component(spark):
    vectors = make_vectors_on_circle([*[0] * 400, 0.3, 1.25, *[1.55] * 400], 0.002, 4)
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [
        (vec_id, vector, 2)
        for vec_id, vector in enumerate(vectors[:20] + vectors[-30:], len(rows))
    ]
    config = NNDescentConfig(
        neighbours=4, max_neighbours=8, max_rounds=2, tile_rows=150
    )
    actual = collect_sorted(
        near_duplicates(
            table(spark, rows, VECTORS_SCHEMA), settings=config, label_column="label"
        )
    )
    assert {row[2] for row in actual} == {0, 802, 822}
    assert actual == [(*row, 1.0) for row in brute_force(rows)]


def test_finds_links_missing_from_overflowing_neighbour_lists(spark):
    # Three clusters, one vector bridging the first two, and one isolated vector.
    vectors = make_vectors_on_circle(
        [*[0] * 5, 0.8, *[3.4] * 5, 2.6, *[4.3] * 4, 1.7, 9], 0.002, 5
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    points_df = table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "vec_id AS id", "label", "embedding AS vector", "1L AS copies"
    )
    cycles = range(6), range(6, 12), range(12, 16)
    edges = [
        (vec_id, cycle[position - 1])
        for cycle in cycles
        for position, vec_id in enumerate(cycle)
    ]
    graph_df = table(spark, edges, "id long, other long")
    graph_df = graph_df.selectExpr(
        "*", f"{LINK_SCORE}D AS merit", "true AS last", "true AS crowded"
    )
    counts_df, components_df = _NNDescentSearch(
        points_df, 0.98, NNDescentConfig(tile_rows=2)
    ).links(graph_df)
    assert collect_sorted(counts_df) == [row[:2] for row in brute_force(rows) if row[1]]
    assert collect_sorted(components_df) == [(vec_id, 0) for vec_id in range(1, 17)]


def test_descent_improves_initial_recall_and_audit_reports_it(spark, monkeypatch):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(make_clustered_vectors([12] * 25, 0.05, 2))
    ]
    expected_link_counts = np.array([row[1] for row in brute_force(rows)])
    init_only_config = NNDescentConfig(
        neighbours=4, orders=1, window=2, max_rounds=0, max_attempts=1
    )
    recalls = []
    monkeypatch.delattr(_NNDescentSearch, "exact_graph")
    for config in (
        replace(init_only_config, target_recall=0),
        replace(init_only_config, max_rounds=3, max_attempts=3),
    ):
        actual = collect_sorted(
            near_duplicates(table(spark, rows, VECTORS_SCHEMA), settings=config)
        )
        recalls.append(np.mean([row[1] for row in actual] / expected_link_counts))
        assert actual[0][4] == pytest.approx(recalls[-1])
    assert recalls[0] < 0.5
    assert recalls[1] >= 0.99


def test_detects_and_recovers_five_missed_pairs_among_20000_vectors(spark, caplog):
    vectors = np.random.default_rng(6).normal(size=(20_000, 24))
    vectors[-5:] = vectors[:5] + 0.1 * vectors[5:10]
    input_df = table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    result_df = near_duplicates(
        input_df,
        settings=NNDescentConfig(orders=1, window=16, max_rounds=0, max_attempts=1),
    )
    expected = [
        (vec_id + offset, 1, vec_id, not offset, 1.0)
        for offset in (0, 19_995)
        for vec_id in range(5)
    ]
    assert collect_sorted(result_df.filter("n_links > 0")) == expected
    assert "The audited recall is only" in caplog.text


def test_recall_is_null_when_audit_finds_no_links(spark):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(np.eye(5).tolist())]
    assert collect_sorted(near_duplicates(table(spark, rows, VECTORS_SCHEMA))) == [
        (vec_id, 0, vec_id, True, None) for vec_id in range(5)
    ]
