"""Compute the leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, the number of eigenvalues above a shift equals the number of positive pivots in the
LDL^T factorisation of the shifted matrix. Bisection on that count isolates one eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two more counts verify that it is the requested eigenvalue.
"""

import numpy as np

EPSILON = np.finfo(float).eps
MAX_ITERATIONS = 200


class Spectrum:
    """The eigenvalues of a symmetric matrix, indexed from 1 in descending order.

    Eigenvalues closer together than ``resolution`` are indistinguishable in double precision.
    """

    def __init__(self, matrix: np.ndarray):
        self._scale = np.abs(matrix).sum(axis=1).max(initial=0) or 1.0
        # Scaling by the infinity norm puts all eigenvalues in [-1, 1] and prevents pivot overflow.
        self._matrix = matrix / self._scale
        self._diagonal, self._couplings = _tridiagonalise(self._matrix)
        self._tolerance = 4 * EPSILON * max(len(matrix), 4)
        self.resolution = self._tolerance * self._scale

    def count_above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        return self._count_above(shift / self._scale)

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``count`` largest eigenvalues and their unit eigenvectors as columns.

        Each vector's largest-magnitude entry is positive. Repeated eigenvalues get deterministic, orthogonal vectors.
        """
        values = np.zeros(count)
        vectors = np.zeros((len(self._matrix), count))
        for i in range(count):
            value, vector = self._converge(i + 1, vectors[:, :i])
            self._certify(i + 1, value)
            values[i], vectors[:, i] = value, vector * np.sign(
                vector[np.abs(vector).argmax()]
            )
        return np.minimum.accumulate(values) * self._scale, vectors

    def _count_above(self, shift: float) -> int:
        """Count the positive pivots of the shifted tridiagonal form, whose LDL^T is stable without pivoting."""
        num_positive, pivot = 0, 1.0
        for diagonal_entry, subdiagonal_sq in zip(self._diagonal, self._couplings):
            pivot = diagonal_entry - shift - subdiagonal_sq / pivot
            if abs(pivot) < EPSILON**2:
                pivot = -(EPSILON**2)
            num_positive += pivot > 0
        return int(num_positive)

    def _halve(self, k: int, low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (midpoint, high) if self._count_above(midpoint) >= k else (low, midpoint)

    def _isolate(self, k: int) -> tuple[float, float]:
        """Bisect to an interval that contains the ``k``-th eigenvalue and no other distinct eigenvalue."""
        low, high = -2.0, 2.0
        while (
            self._count_above(low) - self._count_above(high) > 1
            and high - low > self._tolerance
        ):
            low, high = self._halve(k, low, high)
        return low, high

    def _converge(self, k: int, prev_vectors: np.ndarray) -> tuple[float, np.ndarray]:
        """Find the ``k``-th eigenpair by Rayleigh quotient iteration, orthogonalising against ``prev_vectors``.

        Falls back to bisection when the quotient leaves the bracketing interval.
        """
        low, high = self._isolate(k)
        shift = (low + high) / 2
        vector = np.random.default_rng(k).normal(size=len(prev_vectors))
        for _ in range(MAX_ITERATIONS):
            vector = self._solve(shift, vector)
            # Orthogonalise twice to remove the rounding error left by the first pass.
            for _ in range(2):
                vector -= prev_vectors @ (prev_vectors.T @ vector)
                vector /= np.linalg.norm(vector)
            matvec = self._matrix @ vector
            quotient = vector @ matvec
            residual = (
                matvec - quotient * vector - prev_vectors @ (prev_vectors.T @ matvec)
            )
            low, high = self._halve(k, low, high)
            is_bracketed = low - self._tolerance <= quotient <= high + self._tolerance
            if (
                is_bracketed
                and max(np.linalg.norm(residual), abs(quotient - shift))
                <= self._tolerance
            ):
                return quotient, vector
            shift = quotient if is_bracketed else (low + high) / 2
        raise ArithmeticError(
            f"Eigenvalue {k} did not converge in {MAX_ITERATIONS} steps"
        )

    def _solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        """Run one step of inverse iteration, perturbing the shift to avoid a singular system."""
        try:
            return np.linalg.solve(
                self._matrix - (shift + self._tolerance) * np.eye(len(vector)), vector
            )
        except np.linalg.LinAlgError:
            return self._solve(shift + self._tolerance, vector)

    def _certify(self, k: int, value: float) -> None:
        margin = 4 * self._tolerance
        if (
            not self._count_above(value + margin)
            < k
            <= self._count_above(value - margin)
        ):
            raise ArithmeticError(f"{value * self._scale} is not eigenvalue {k}")


def _tridiagonalise(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Return the diagonal and the squared subdiagonal (with a leading 0) of the Householder tridiagonal form.

    The reduction preserves eigenvalues and runs once, after which each eigenvalue count is O(n) instead of O(n^3).
    """
    submatrix = matrix.copy()
    diagonal = []
    subdiagonal_sq = [0.0]
    while len(submatrix):
        diagonal.append(float(submatrix[0, 0]))
        reflector = submatrix[1:, 0].copy()
        submatrix = submatrix[1:, 1:]
        norm = float(np.linalg.norm(reflector))
        subdiagonal_sq.append(norm**2)
        if norm > EPSILON**2:
            reflector[0] += np.copysign(norm, reflector[0])
            reflector /= np.linalg.norm(reflector)
            matvec = submatrix @ reflector
            update = 2 * np.outer(reflector, matvec - (reflector @ matvec) * reflector)
            submatrix -= update + update.T
    return diagonal, subdiagonal_sq
