"""Leading eigenvectors of a symmetric matrix that fits into one machine's memory.

The matrix is reduced to tridiagonal form by Householder reflections. Counting sign changes
in its Sturm sequence tells how many eigenvalues lie below a number, so bisection finds the
leading ones without the rest. Inverse iteration gives their vectors; vectors of eigenvalues
that lie close together are made orthogonal to each other in every step.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues this close together, relative to the largest entry, count as one cluster.
CLUSTER = 1e-3
BISECTIONS = 110
INVERSE_STEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections, first one first."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        v = x / length if length > 0 else x
        reflections.append(v)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each number of ``at``."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate([[0.0], off ** 2])
    ratio, below = np.ones(len(at)), np.zeros(len(at), int)
    for d, s in zip(diagonal, squares):
        ratio = d - at - s / ratio
        ratio = np.where(np.abs(ratio) < least, -least, ratio)
        below += ratio < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` largest eigenvalues, falling, by bisection."""
    beside = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low = np.full(many, (diagonal - beside).min())
    high = np.full(many, (diagonal + beside).max())
    place = len(diagonal) - 1 - np.arange(many)  # so many eigenvalues are smaller
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        over = count_below(diagonal, off, middle) > place
        low, high = np.where(over, low, middle), np.where(over, middle, high)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for each shift and its column, swapping rows for stability."""
    n, least = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-300)
    pivot, upper = np.empty((n, len(shifts))), np.zeros((n, len(shifts)))
    second, x = np.zeros((n, len(shifts))), right.copy()
    a, b = diagonal[0] - shifts, np.full(len(shifts), off[0] if n > 1 else 0.0)
    for i in range(n - 1):
        c, d = np.full(len(shifts), off[i]), diagonal[i + 1] - shifts
        e = np.full(len(shifts), off[i + 1] if i + 2 < n else 0.0)
        swap = np.abs(c) > np.abs(a)
        pivot[i], upper[i], second[i] = np.where(swap, c, a), np.where(swap, d, b), np.where(swap, e, 0)
        pivot[i] = np.where(np.abs(pivot[i]) < least, least, pivot[i])
        factor = np.where(swap, a, c) / pivot[i]
        top, bottom = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        x[i], x[i + 1] = top, bottom - factor * top
        a = np.where(swap, b, d) - factor * upper[i]
        b = np.where(swap, 0, e) - factor * second[i]
    pivot[n - 1] = np.where(np.abs(a) < least, least, a)
    for i in reversed(range(n)):
        if i + 1 < n:
            x[i] -= upper[i] * x[i + 1]
        if i + 2 < n:
            x[i] -= second[i] * x[i + 2]
        x[i] /= pivot[i]
    return x


def leading_eigenvectors(matrix: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``many`` largest eigenvalues, falling, and their unit vectors as columns."""
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, many)
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    x = np.random.default_rng(0).standard_normal((len(diagonal), many))
    for _ in range(INVERSE_STEPS):
        x = solve_shifted(diagonal, off, values, x / np.linalg.norm(x, axis=0))
        x /= np.abs(x).max(axis=0)
        first = 0
        for k in range(many):
            if k and values[k - 1] - values[k] > CLUSTER * size:
                first = k
            for _ in range(2):
                x[:, k] -= x[:, first:k] @ (x[:, first:k].T @ x[:, k])
            x[:, k] /= np.linalg.norm(x[:, k])
    for k, v in reversed(list(enumerate(reflections))):
        x[k + 1:] -= 2 * np.outer(v, v @ x[k + 1:])
    return values, x
