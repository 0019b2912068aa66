"""Eigendecomposition of a scatter matrix from its pivoted Cholesky factor.

With ``scatter = L @ L.T``, rotating pairs of columns of ``L`` preserves the product. Once the
columns are orthogonal, their squared norms are the eigenvalues and their directions are the
eigenvectors. The product is never recomputed, so small eigenvalues keep their relative accuracy
even if the dimensions differ in scale by many orders of magnitude
(Veselić and Hari; Demmel and Veselić).
"""

from collections.abc import Iterator

import numpy as np

MAX_SWEEPS = 60

_EPSILON = np.finfo(np.float64).eps


def compute_principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalize(pivoted_cholesky(scatter))
    eigenvalues = np.einsum("ij,ij->j", columns, columns)
    order = np.argsort(-eigenvalues, kind="stable")
    axes = (columns / np.sqrt(eigenvalues))[:, order]
    return eigenvalues[order], axes * [np.sign(max(axis, key=abs)) for axis in axes.T]


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return ``L`` with ``L @ L.T = scatter``: one column per pivot, triangular in pivot order.

    Each step pivots on the dimension with the largest residual variance. A dimension whose residual
    is only rounding error relative to its original variance is linearly dependent on earlier
    pivots and is skipped, so ``L`` has the same rank as the matrix.
    """
    size = len(scatter)
    factor = np.zeros((size, size))
    residual_variance = scatter.diagonal().astype(np.float64)
    tolerance = 64 * size * _EPSILON * residual_variance
    is_unpivoted = np.ones(size, bool)
    for rank in range(size):
        candidates = np.where(
            is_unpivoted & (residual_variance > tolerance), residual_variance, 0
        )
        pivot = candidates.argmax()
        if not candidates[pivot]:
            return factor[:, :rank]
        residual_column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = np.where(is_unpivoted, residual_column, 0) / np.sqrt(
            residual_variance[pivot]
        )
        residual_variance -= factor[:, rank] ** 2
        is_unpivoted[pivot] = False
    return factor


def orthogonalize(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize the factor's columns using one-sided Jacobi rotations."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise RuntimeError(f"The columns were not orthogonal after {MAX_SWEEPS} sweeps.")


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rounds of disjoint column pairs in round-robin order, covering each pair once."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[len(indices) // 2 :][::-1]
        in_bounds = np.maximum(left, right) < num_columns
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize each pair in place with the smallest rotation and return the number rotated."""
    a, b = columns[left], columns[right]
    aa, bb, ab = (np.einsum("ij,ij->i", *pair) for pair in ((a, a), (b, b), (a, b)))
    needs_rotation = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    cotangent = (bb - aa)[needs_rotation] / (2 * ab[needs_rotation])
    tangent = (
        np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    )[:, None]
    a, b, cosine = a[needs_rotation], b[needs_rotation], 1 / np.hypot(1, tangent)
    columns[left[needs_rotation]] = cosine * (a - tangent * b)
    columns[right[needs_rotation]] = cosine * (b + tangent * a)
    return int(needs_rotation.sum())
