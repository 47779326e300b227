"""Test the eigensolver and whitening transform against LAPACK and exact arithmetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rinkline.llm import queries
from rinkline.llm.eigen import leading_eigenpairs, sturm_counts, tridiagonalise
from rinkline.llm.whitening import Spread, Whitening
from tests.llm.made_up import collect_sorted, table

RNG = np.random.default_rng(5)
VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [float("nan"), 0.0, 0.0],
    [float("inf"), 0.0, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_eigenvalues(eigenvalues) -> np.ndarray:
    basis = np.linalg.qr(RNG.normal(size=(len(eigenvalues), len(eigenvalues))))[0]
    return basis * eigenvalues @ basis.T


MATRICES = {
    "random": make_matrix_with_eigenvalues(RNG.normal(size=64)),
    "repeated": make_matrix_with_eigenvalues([5.0] * 12 + [2.0] * 7 + [0.0] * 9),
    "all equal": make_matrix_with_eigenvalues(np.ones(40)),
    "nearly repeated": make_matrix_with_eigenvalues(1 + 1e-14 * np.arange(30)),
    "graded": make_matrix_with_eigenvalues(1e12 * 0.1 ** np.arange(24)),
    "diagonal": np.diag([3.0, 1.0, 3.0, 0.0, 3.0, 1.0]),
    "close pairs": np.diag(np.abs(np.arange(21.0) - 10))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "equal blocks": np.kron(np.eye(4), make_matrix_with_eigenvalues([1.0, 2.0, 3.0])),
    "single": np.array([[7.0]]),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = (MATRICES[name] + MATRICES[name].T) / 2
    (eigenvalues, eigenvectors), tolerance = leading_eigenpairs(
        matrix, 16
    ), 1e-13 * np.linalg.norm(matrix)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:16], rel=0, abs=tolerance
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_counts_match_number_of_eigenvalues_below_each_shift():
    matrix = MATRICES["random"]
    shifts = np.linspace(-4, 4, 50)
    expected = np.searchsorted(np.linalg.eigvalsh(matrix), shifts)
    assert list(sturm_counts(*tridiagonalise(matrix)[:2], shifts)) == list(expected)


def test_whitening_preserves_precision_at_large_offsets_and_ignores_invalid_vectors(
    spark,
):
    base_vectors = RNG.integers(-50, 50, (60, 3)) * [1, 4, 9]
    base_vectors = np.vstack([base_vectors, base_vectors[:5]])
    vectors_df = table(
        spark,
        list(enumerate([*(base_vectors + 1e15).tolist(), *INVALID_EMBEDDINGS])),
        VECTORS_SCHEMA,
    )
    whitening = Whitening.fit(vectors_df, 2)
    assert whitening.spread.count == 65
    assert whitening.spread.covariance == pytest.approx(
        np.cov(base_vectors.T, ddof=0), rel=1e-12
    )
    assert whitening.identity_error(vectors_df) < 1e-12
    actual = [
        row[1]
        for row in collect_sorted(
            vectors_df.select("vec_id", whitening.whitened(spark, "embedding"))
        )
    ]
    assert actual[65:] == [None] * len(INVALID_EMBEDDINGS)
    expected = (
        (base_vectors - base_vectors.mean(axis=0))
        @ whitening.components
        / np.sqrt(whitening.eigenvalues)
    )
    assert np.array(actual[:65]) == pytest.approx(expected, abs=1e-12)


def test_identity_error_is_computed_on_input_dataframe(spark):
    vectors = RNG.normal(size=(50, 3))
    whitening = Whitening.fit(
        table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA), 3
    )
    assert whitening.identity_error(
        table(spark, list(enumerate((2 * vectors).tolist())), VECTORS_SCHEMA)
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        (INVALID_EMBEDDINGS[:5], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[i, 2.0 * i, 7.0] for i in range(9)], 1),
    ],
    ids=["empty", "unusable", "one point", "a line"],
)
def test_drops_zero_variance_components(spark, vectors, components):
    vectors_df = table(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    whitening = Whitening.fit(vectors_df, 16)
    assert list(whitening.explained) == pytest.approx([1.0] * components)
    assert whitening.identity_error(vectors_df) < 1e-12
    assert {
        len(row[0] or [])
        for row in collect_sorted(
            vectors_df.select(whitening.whitened(spark, "embedding"))
        )
    } <= {components}


def test_scaled_deviation_is_exact_or_null_on_overflow(spark):
    offset = 2**62
    points_df = table(
        spark,
        [(0, [offset + 1, 5]), (1, [offset, 10**9]), (2, [offset + 1, 0])],
        "vec_id long, point array<long>",
    )
    stats = Spread.of(points_df, "point")
    assert stats.sums == [3 * offset + 2, 10**9 + 5]
    points_df = points_df.union(
        table(spark, [(3, [0, 0])], "vec_id long, point array<long>")
    )
    expected = [
        1 + (10**9 - 10) ** 2,
        4 + (2 * 10**9 - 5) ** 2,
        1 + (10**9 + 5) ** 2,
        None,
    ]
    assert collect_sorted(
        points_df.select("vec_id", stats.scaled_deviation("point"))
    ) == list(enumerate(expected))


def test_whitened_embeddings_query_matches_numpy(spark, tmp_path):
    vectors = (RNG.normal(size=(120, 20)) * np.linspace(0.1, 0.6, 20)).astype(
        np.float32
    )
    vectors = np.vstack([vectors, vectors[:1].repeat(60, axis=0)])
    invalid_vectors = [
        None,
        [None] * 20,
        [float("nan")] * 20,
        [float("-inf")] * 20,
        [1e30] * 20,
    ]
    embeddings = pa.array([*vectors.tolist(), *invalid_vectors], pa.list_(pa.float32()))
    columns = {"vec_id": range(185), "embedding": embeddings, "point": range(185)}
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    actual = np.array(
        collect_sorted(queries.whitened_embeddings(spark, str(tmp_path)))
    ).reshape(180, 16, 7)

    points = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    distinct_points = np.unique(points, axis=0)
    eigenvalues, components = np.linalg.eigh(np.cov(distinct_points.T, ddof=0))
    whitened = (
        (points - distinct_points.mean(axis=0)) @ components / np.sqrt(eigenvalues)
    )[:, :-17:-1]
    assert (actual[..., 1] == np.arange(1, 17)).all() and (actual[..., 2] == 120).all()
    assert (
        actual[..., 3].T
        == np.square(120 * points - distinct_points.sum(axis=0)).sum(axis=1)
    ).all()
    assert actual[..., 4] * np.sign(actual[0, :, 4] * whitened[0]) == pytest.approx(
        whitened, abs=1e-9
    )
    assert actual[0, :, 5] == pytest.approx(
        eigenvalues[:-17:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual[..., 6].min() == actual[..., 6].max() < 1e-12
