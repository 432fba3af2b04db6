"""Matrix-free block Jacobi-Davidson solver for the largest eigenpairs of a symmetric matrix.

Each matrix product costs a pass over the data, so it is batched across all requested eigenpairs. The driver
stores a few vectors per eigenpair and never materializes the matrix.
"""

from collections.abc import Callable

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Residual tolerance relative to the largest eigenvalue, limited by rounding error in the matrix products.
DOUBLE_PRECISION_TOLERANCE = 256 * np.finfo(float).eps

# Track extra eigenpairs so that convergence of the last requested one does not depend only on the gap to the next.
_EXTRA_EIGENPAIRS = 4


def jacobi_davidson(
    multiply: MatrixProduct,
    dimensions: int,
    count: int,
    tolerance: float = DOUBLE_PRECISION_TOLERANCE,
    inner_steps: int = 6,
    max_expansions: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues of a positive semi-definite matrix and their unit eigenvectors.

    Eigenvalues are in descending order and eigenvectors are columns. Rayleigh-Ritz extracts approximate eigenpairs
    from a search subspace. Leading pairs with residuals within the tolerance are locked and deflated. For the rest,
    `inner_steps` MINRES iterations on the projected correction equations give the vectors that expand the subspace.
    When the subspace reaches its size limit, it is restarted from the leading Ritz vectors.
    """
    rng = np.random.default_rng(0)
    count = min(count, dimensions)
    eigenvalues = np.empty(0)
    locked = np.empty((dimensions, 0))
    basis = basis_image = np.empty((dimensions, 0))
    corrections = rng.standard_normal((dimensions, count + _EXTRA_EIGENPAIRS))
    for _ in range(max_expansions):
        new_vectors = _build_expansion_vectors(
            corrections, np.hstack([locked, basis]), rng
        )
        basis = np.hstack([basis, new_vectors])
        basis_image = np.hstack([basis_image, multiply(new_vectors)])

        projected = basis.T @ basis_image
        ritz_values, rotation = (
            factor[..., ::-1]
            for factor in np.linalg.eigh((projected + projected.T) / 2)
        )
        basis = basis @ rotation
        basis_image = basis_image @ rotation
        residuals = _project_out(basis_image - basis * ritz_values, locked)
        is_converged = np.linalg.norm(residuals, axis=0) <= tolerance * eigenvalues.max(
            initial=ritz_values[0]
        )
        # Once the vectors span the full space, the Ritz pairs are exact up to rounding error in the products.
        is_converged |= locked.shape[1] + basis.shape[1] == dimensions

        num_to_lock = min(int(np.cumprod(is_converged).sum()), count - len(eigenvalues))
        eigenvalues = np.append(eigenvalues, ritz_values[:num_to_lock])
        locked = np.hstack([locked, basis[:, :num_to_lock]])
        if len(eigenvalues) == count:
            descending_order = np.argsort(-eigenvalues, kind="stable")
            return eigenvalues[descending_order], locked[:, descending_order]

        active = slice(
            num_to_lock, num_to_lock + count - len(eigenvalues) + _EXTRA_EIGENPAIRS
        )
        deflation_basis = np.hstack([locked, basis[:, active]])
        corrections = _solve_correction_equations(
            multiply,
            deflation_basis,
            ritz_values[active],
            residuals[:, active],
            inner_steps,
        )
        restart_columns = slice(
            num_to_lock, num_to_lock + 3 * (count + _EXTRA_EIGENPAIRS)
        )
        basis = basis[:, restart_columns]
        basis_image = basis_image[:, restart_columns]
    raise ArithmeticError(
        f"only {len(eigenvalues)} of {count} eigenpairs converged in {max_expansions} expansions"
    )


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _build_expansion_vectors(
    corrections: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize `corrections` against `basis`, replacing nearly linearly dependent directions with random ones."""
    num_vectors = min(corrections.shape[1], len(basis) - basis.shape[1])
    corrections = _safe_divide(corrections, np.linalg.norm(corrections, axis=0))
    directions, singular_values, _ = np.linalg.svd(
        _project_out(corrections, basis), full_matrices=False
    )
    directions = np.where(
        singular_values > 1e-8, directions, rng.standard_normal(directions.shape)
    )[:, :num_vectors]
    for _ in range(2):
        directions = np.linalg.qr(_project_out(directions, basis)).Q
    return directions


def _solve_correction_equations(
    multiply: MatrixProduct,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -residual for each eigenpair, where P projects out `deflation_basis`."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(multiply(vectors) - vectors * shifts, deflation_basis)

    return minres(
        apply_projected_operator, -_project_out(residuals, deflation_basis), steps
    )


def minres(multiply: MatrixProduct, rhs: np.ndarray, steps: int) -> np.ndarray:
    """For each column, return the x that minimizes the norm of `rhs - multiply(x)` within `steps` Lanczos iterations.

    The operator must be symmetric, may be indefinite, and may differ from column to column.
    """
    signed_residual = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, signed_residual)
    beta = np.zeros_like(signed_residual)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    cosine = prev_cosine = np.ones_like(signed_residual)
    sine = prev_sine = np.zeros_like(signed_residual)
    for _ in range(steps):
        next_vector = multiply(vector) - prev_vector * beta
        alpha = np.sum(vector * next_vector, axis=0)
        next_vector -= vector * alpha
        next_beta = np.linalg.norm(next_vector, axis=0)

        # Apply the last two Givens rotations to the new tridiagonal column, then zero its subdiagonal with a third.
        superdiagonal = prev_cosine * cosine * beta + sine * alpha
        pivot = cosine * alpha - prev_cosine * sine * beta
        gamma = np.hypot(pivot, next_beta)
        unscaled_direction = (
            vector - direction * superdiagonal - prev_direction * prev_sine * beta
        )
        prev_direction = direction
        direction = _safe_divide(unscaled_direction, gamma)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(pivot, gamma)
        sine = _safe_divide(next_beta, gamma)

        solution = solution + direction * cosine * signed_residual
        signed_residual = -sine * signed_residual
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning zero where the denominator is zero."""
    return numerator / np.where(denominator == 0, np.inf, denominator)
