"""Double-precision eigendecomposition of symmetric matrices, refined from a single-precision solution.

Uses the method of Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (parts I and II),
which needs only matrix products and converges quadratically. It cannot separate eigenvalues whose gap is below the
current error, so each such cluster is shifted to zero, which widens its relative gaps, and solved separately.
"""

import numpy as np

_MAX_ITERATIONS = 20
_CORRECTIONS_PER_CLUSTER = 3

# Eigenvalues are well separated if their gap exceeds this multiple of the error, which keeps every correction small.
_SEPARATION = 100
_ROUNDING_TOLERANCE = 32 * np.finfo(np.float64).eps


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a symmetric matrix in descending order, and its unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive. A repeated eigenvalue gets an arbitrary orthonormal
    basis of its eigenspace.
    """
    scale = np.abs(matrix).max() or 1.0
    matrix = matrix / scale
    tolerance = _ROUNDING_TOLERANCE * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    eigenvectors = single_precision_eigenvectors(matrix)
    for _ in range(_MAX_ITERATIONS):
        refined_vectors, eigenvalues, error = apply_refinement_step(
            matrix, eigenvectors
        )
        if error <= tolerance:
            order = np.argsort(-eigenvalues, kind="stable")
            largest_entries = eigenvectors[
                np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))
            ]
            return (
                scale * eigenvalues[order],
                (eigenvectors * np.sign(largest_entries))[:, order],
            )
        eigenvectors = refined_vectors
        for cluster in _clusters(eigenvalues, _SEPARATION * error):
            eigenvectors[:, cluster] = _solve_cluster(
                matrix, eigenvectors[:, cluster], eigenvalues[cluster].mean()
            )
    raise ArithmeticError("the eigenvectors did not converge")


def single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Return eigenvectors accurate to about seven digits, or fewer where eigenvalues are close together."""
    scaled = matrix / (np.abs(matrix).max() or 1.0)
    return np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)


def apply_refinement_step(
    matrix: np.ndarray, eigenvectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one refinement step. Return the refined eigenvectors, and the eigenvalues and error of the input ones."""
    residual = np.eye(len(matrix)) - eigenvectors.T @ eigenvectors
    rotated = _symmetrize(eigenvectors.T @ matrix @ eigenvectors)
    eigenvalues = rotated.diagonal() / (1 - residual.diagonal())
    error = 2 * (
        np.linalg.norm(rotated - np.diag(eigenvalues))
        + np.abs(eigenvalues).max() * np.linalg.norm(residual)
    )
    gaps = eigenvalues - eigenvalues[:, None]
    correction = np.divide(
        rotated + eigenvalues * residual,
        gaps,
        out=residual / 2,
        where=np.abs(gaps) > _SEPARATION * error,
    )
    return eigenvectors + eigenvectors @ correction, eigenvalues, error


def _clusters(eigenvalues: np.ndarray, max_gap: float) -> list[np.ndarray]:
    order = np.argsort(eigenvalues)
    groups = np.split(order, np.flatnonzero(np.diff(eigenvalues[order]) > max_gap) + 1)
    return [group for group in groups if len(group) > 1]


def _solve_cluster(matrix: np.ndarray, basis: np.ndarray, shift: float) -> np.ndarray:
    shifted = _symmetrize(basis.T @ (matrix @ basis - shift * basis))
    rotation = single_precision_eigenvectors(shifted)
    for _ in range(_CORRECTIONS_PER_CLUSTER):
        rotation, _, _ = apply_refinement_step(shifted, rotation)
    return basis @ rotation


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
