"""Leading eigenvalues and eigenvectors of a symmetric matrix (Golub and Van Loan, Matrix Computations, chapter 8).

The matrix is reduced to tridiagonal form with Householder reflections. Sturm sequence bisection then finds only the
requested eigenvalues, and inverse iteration computes their eigenvectors.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps
_BISECTION_STEPS = 110
_INVERSE_ITERATIONS = 4
# Inverse iteration needs reorthogonalisation when eigenvalues are closer than this fraction of the norm.
_CLUSTER_GAP = 1e-3


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are chosen so that the largest-magnitude entry of each eigenvector is positive.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not (k and scale):
        return np.zeros(k), np.eye(len(matrix), k)
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    values = tridiagonal.greatest_eigenvalues(k)
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reversed(reflectors):
        vectors[-len(reflector) :] -= 2 * np.outer(
            reflector, reflector @ vectors[-len(reflector) :]
        )
    return values * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(0), np.arange(k)]
    )


@dataclass(frozen=True)
class Tridiagonal:
    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """Upper bound on the absolute value of any eigenvalue."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift, which equals the number of negative pivots of the shifted matrix."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        min_pivot = self.norm * _EPSILON**3
        for diag, off_diag_squared in zip(self.diagonal, np.append(0, self.beside**2)):
            pivots = diag - shifts - off_diag_squared / pivots
            pivots[np.abs(pivots) < min_pivot] = min_pivot
            counts += pivots < 0
        return counts

    def greatest_eigenvalues(self, k: int) -> np.ndarray:
        target_ranks = len(self.diagonal) - 1 - np.arange(k)
        low = np.full(k, -2 * self.norm)
        high = np.full(k, 2 * self.norm)
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            too_high = self.count_below(middle) > target_ranks
            low = np.where(too_high, low, middle)
            high = np.where(too_high, middle, high)
        return low

    def eigenvectors(self, values: np.ndarray) -> np.ndarray:
        """Return one eigenvector column per eigenvalue (in descending order), orthogonalised within each cluster."""
        vectors = np.random.default_rng(0).standard_normal(
            (len(values), len(self.diagonal))
        )
        cluster_start, shift = 0, np.inf
        for i, (value, vector) in enumerate(zip(values, vectors)):
            if shift - value > _CLUSTER_GAP * self.norm:
                cluster_start = i
            # Equal shifts would converge to the same vector, and projecting it out would leave only rounding error.
            shift = min(value, shift - 4 * _EPSILON * self.norm)
            cluster_basis = vectors[cluster_start:i]
            for _ in range(_INVERSE_ITERATIONS):
                vector[:] = self.solve_shifted(shift, vector)
                for _ in range(2):
                    vector -= cluster_basis @ vector @ cluster_basis
                    vector /= np.linalg.norm(vector)
        return vectors.T

    def solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(T - shift) x = rhs`` by Gaussian elimination with partial pivoting, clamping near-zero pivots."""
        size = len(self.diagonal)
        min_pivot = self.norm * _EPSILON
        # Each row holds three coefficients, starting at the column being eliminated, and its right-hand side.
        lower_rows = np.column_stack(
            [
                self.beside,
                self.diagonal[1:] - shift,
                np.append(self.beside, 0)[1:],
                rhs[1:],
            ]
        )
        current_row = np.array(
            [self.diagonal[0] - shift, np.append(self.beside, 0)[0], 0, rhs[0]]
        )
        upper = []
        for next_row in [*lower_rows, np.zeros(4)]:
            swap = abs(next_row[0]) > max(abs(current_row[0]), min_pivot)
            pivot_row, other_row = (
                (next_row, current_row) if swap else (current_row, next_row)
            )
            pivot_row[0] = np.copysign(max(abs(pivot_row[0]), min_pivot), pivot_row[0])
            reduced = other_row - other_row[0] / pivot_row[0] * pivot_row
            current_row = np.array([reduced[1], reduced[2], 0, reduced[3]])
            upper.append(pivot_row)
        solution = np.zeros(size + 2)
        for row in reversed(range(size)):
            solution[row] = (
                upper[row][3] - upper[row][1:3] @ solution[row + 1 : row + 3]
            ) / upper[row][0]
        return solution[:size]


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the Householder vectors used in the reduction."""
    work, reflectors = matrix.astype(float), []
    for step in range(1, len(work) - 1):
        reflector = work[step:, step - 1].copy()
        submatrix = work[step:, step:]
        work[step, step - 1] = -np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= work[step, step - 1]
        if (norm := np.linalg.norm(reflector)) > _EPSILON**2:
            reflector /= norm
            product = submatrix @ reflector
            update = np.outer(
                reflector, 2 * (product - (reflector @ product) * reflector)
            )
            submatrix -= update + update.T
            reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors
