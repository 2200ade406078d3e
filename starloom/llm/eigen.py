"""Leading eigenvectors of a symmetric matrix.

The matrix is turned into a tridiagonal one by Householder reflections.
Sturm counts tell how many of its eigenvalues lie below a number, and
halving intervals by them finds the largest ones.  Inverse iteration gives
their vectors; those of eigenvalues close to each other are kept at right
angles.  The work depends on the size of the matrix alone.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the largest form a cluster.
_CLOSE = 1e-3
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and the orthogonal ``q`` with matrix = q @ T @ q.T."""
    a, size = np.array(matrix, float), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1:, k].copy()
        length = np.linalg.norm(mirror)
        if not length:
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def _below(diagonal: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the negative pivots of T - point."""
    least = _EPS * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny)
    pivot = diagonal[0] - points
    count = (pivot < 0).astype(int)
    for d, s in zip(diagonal[1:], side):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - points - s * s / pivot
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    size = len(diagonal)
    reach = np.abs(np.r_[side, 0]) + np.abs(np.r_[0, side])  # eigenvalues lie within these of the diagonal
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    high += _EPS * np.abs(high)
    rank = size - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = _below(diagonal, side, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchange; pivots of zero count as ``least``."""
    size = len(diagonal)
    rows = [[diagonal[0], side[0] if size > 1 else 0.0, 0.0]]
    x = right.copy()
    for i in range(size - 1):
        upper, lower = rows[i], [side[i], diagonal[i + 1], side[i + 1] if i + 2 < size else 0.0]
        if abs(lower[0]) > abs(upper[0]):
            upper, lower = lower, upper
            x[i], x[i + 1] = x[i + 1], x[i]
        upper[0] = upper[0] or least
        factor = lower[0] / upper[0]
        rows[i] = upper
        rows.append([lower[1] - factor * upper[1], lower[2] - factor * upper[2], 0.0])
        x[i + 1] -= factor * x[i]
    for i in range(size - 1, -1, -1):
        row = rows[i]
        x[i] -= row[1] * (x[i + 1] if i + 1 < size else 0) + row[2] * (x[i + 2] if i + 2 < size else 0)
        x[i] /= row[0] if abs(row[0]) > least else least
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns."""
    size, count = len(matrix), min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(size)[:, :count]
    diagonal, side, q = tridiagonal(np.asarray(matrix, float) / scale)
    values = largest_eigenvalues(diagonal, side, count)
    vectors, begin, draw = np.zeros((size, count)), 0, np.random.default_rng(3)
    for i, value in enumerate(values):
        if i and values[i - 1] - value > _CLOSE * max(abs(values[0]), _EPS):
            begin = i
        x = draw.normal(size=size)
        for _ in range(5):
            x = _solve(diagonal - value, side, x, _EPS)
            x /= np.abs(x).max()
            for _ in range(2):  # twice, as the first pass leaves rounding errors of long vectors
                x -= vectors[:, begin:i] @ (vectors[:, begin:i].T @ x)
            x /= np.linalg.norm(x)
        vectors[:, i] = x
    return values * scale, q @ vectors
