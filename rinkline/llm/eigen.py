"""Leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, chapter 8).

Householder reflections reduce the matrix to tridiagonal form, bisection on Sturm counts finds only the requested
eigenvalues, and inverse iteration finds their eigenvectors.
"""

import numpy as np

EPSILON = np.finfo(float).eps
# Eigenvalues closer than this fraction of the norm form a cluster, whose eigenvectors are explicitly orthogonalised.
CLUSTER_GAP = 1e-3
_HALVINGS, _ITERATIONS = 110, 4


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).sum(axis=1).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off_diagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = _bisect_eigenvalues(diagonal, off_diagonal, count)
    vectors = _inverse_iteration(diagonal, off_diagonal, eigenvalues)
    for reflector in reversed(reflectors):
        tail = vectors[-len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    return eigenvalues * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    )


def tridiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce to a similar tridiagonal matrix. Return its diagonal, off-diagonal and the unit Householder vectors."""
    work, reflectors = matrix.astype(float), []
    for i in range(len(work) - 2):
        reflector = work[i + 1 :, i].copy()
        submatrix = work[i + 1 :, i + 1 :]
        if np.linalg.norm(reflector[1:]) < EPSILON**2:
            continue
        work[i + 1, i] = -np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= work[i + 1, i]
        reflector /= np.linalg.norm(reflector)
        update = submatrix @ reflector
        update = 2 * (update - (reflector @ update) * reflector)
        submatrix -= np.column_stack([reflector, update]) @ np.array(
            [update, reflector]
        )
        reflectors.append(reflector)
    return work.diagonal().copy(), work.diagonal(-1).copy(), reflectors


def sturm_counts(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for entry, off_diagonal_sq in zip(
        diagonal, np.append(0, off_diagonal**2), strict=True
    ):
        pivots = entry - shifts - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < EPSILON**4] = -(EPSILON**4)
        counts += pivots < 0
    return counts


def _bisect_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, count: int
) -> np.ndarray:
    """Find the `count` largest eigenvalues by vectorised bisection. Assumes they were scaled into [-1, 1]."""
    low = np.full(count, -2.0)
    high = np.full(count, 2.0)
    ranks = len(diagonal) - 1 - np.arange(count)
    for _ in range(_HALVINGS):
        middle = (low + high) / 2
        is_above = sturm_counts(diagonal, off_diagonal, middle) > ranks
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return (low + high) / 2


def _inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    vectors = np.random.default_rng(0).normal(size=(len(diagonal), len(eigenvalues)))
    cluster_start = 0
    shift = np.inf
    for i, eigenvalue in enumerate(eigenvalues):
        if i and eigenvalues[i - 1] - eigenvalue > CLUSTER_GAP:
            cluster_start = i
        # Equal shifts would amplify the same direction again, leaving only rounding error after orthogonalisation.
        shift = min(eigenvalue, shift - 10 * EPSILON)
        vector = vectors[:, i]
        basis = vectors[:, cluster_start:i]
        for _ in range(_ITERATIONS):
            vector = _solve_tridiagonal(diagonal - shift, off_diagonal, vector)
            # Orthogonalise twice: the second pass removes the cancellation error left by the first.
            for _ in range(2):
                vector -= basis @ (basis.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    return vectors


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve by Gaussian elimination with partial pivoting.

    The system is intentionally singular, so near-zero pivots are replaced with `EPSILON`.
    """

    def clamp_pivot(row: list[float]) -> list[float]:
        return row if abs(row[0]) >= EPSILON else [EPSILON, *row[1:]]

    off_diagonal = [*off_diagonal.tolist(), 0.0]
    upper = []
    row = [diagonal[0], off_diagonal[0], 0.0, rhs[0]]
    for i in range(1, len(diagonal)):
        next_row = [off_diagonal[i - 1], diagonal[i], off_diagonal[i], rhs[i]]
        pivot, other = (
            (clamp_pivot(row), next_row)
            if abs(row[0]) >= abs(next_row[0])
            else (clamp_pivot(next_row), row)
        )
        first, second, constant = (
            b - other[0] / pivot[0] * a
            for a, b in zip(pivot[1:], other[1:], strict=True)
        )
        upper.append(pivot)
        row = [first, second, 0.0, constant]
    solution = [0.0, 0.0]
    for leading_coeff, first, second, constant in reversed([*upper, clamp_pivot(row)]):
        solution.append(
            (constant - first * solution[-1] - second * solution[-2]) / leading_coeff
        )
    return np.array(solution[:1:-1])
