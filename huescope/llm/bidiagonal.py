"""Singular values and directions of a small upper triangular matrix.

A Householder reduction makes the matrix bidiagonal, differential quotient
difference steps (dqds) find the squared singular values, each to its last
digits however small it is, and a twisted factorisation gives the direction of
each.  The matrix has as many rows as the data have dimensions, never more.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
CLOSE = 1e-3  # directions of values nearer than this share are made orthogonal


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection maps ``x`` to a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, upper, basis``: the matrix equals ``Q B basis.T`` with B bidiagonal and Q orthogonal."""
    a = matrix.astype(float)
    n = len(a)
    basis = np.eye(n)
    for i in range(n):
        v = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < n:
            v = _reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            basis[:, i + 1:] -= 2 * np.outer(basis[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """One dqds step and the least pivot on its way; None if the shift exceeds the least value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e, least)


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    q, e = diagonal ** 2, upper ** 2
    found, total, guess = [], 0.0, 0.0  # the shifts taken so far sum to total
    while len(q):
        cuts = np.flatnonzero(e <= _EPS ** 2 * (total + q[1:]))
        if len(q) == 1 or len(cuts):  # the part behind the last cut is solved on its own
            first = cuts[-1] + 1 if len(cuts) else 0
            part = q[first:] if first == len(q) - 1 else squared_values(np.sqrt(q[first:]),
                                                                        np.sqrt(e[first:]))
            found.extend(total + part)
            q, e, guess = q[:first], e[:max(first - 1, 0)], 0.0
            continue
        while (step := _step(q, e, guess)) is None:
            guess = guess / 4 if guess > _EPS * q[-1] else 0.0  # too large; no shift always succeeds
        q, e, least = step
        total += guess
        half = (q[-1] + q[-2] + e[-1]) / 2
        near = q[-1] * q[-2] / (half + np.sqrt(max(half ** 2 - q[-1] * q[-2], 0.0)))
        guess = min(least, near)
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float, taken: list[np.ndarray]) -> np.ndarray:
    """The direction of a squared singular value, at right angles to the ``taken`` ones.

    The shifted matrix is factored from both ends; the two meet where the
    remaining pivot is smallest, and the direction follows from there.
    """
    n = len(diagonal)
    d, low = diagonal ** 2, upper / diagonal[:-1]
    tiny = np.finfo(float).tiny / _EPS
    down, up = np.empty(n - 1), np.empty(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = s[i] + d[i]
        down[i] = d[i] * low[i] / (pivot if pivot else tiny)
        s[i + 1] = down[i] * low[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + p[i + 1]
        ratio = d[i] / (pivot if pivot else tiny)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    best, rest = None, -1.0
    for start in np.argsort(np.abs(s + p + value))[:len(taken) + 3]:
        z = np.zeros(n)
        z[start] = 1.0
        for i in range(start - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(start, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in taken:
                z -= (other @ z) * other
        length = np.linalg.norm(z)
        if length > rest:
            best, rest = z / max(length, tiny), length
        if rest > 0.5:
            break
    return best


def right_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values and, as columns, their right directions."""
    diagonal, upper, basis = bidiagonalise(matrix)
    n = len(diagonal)
    scale = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    if scale == 0:
        return np.zeros(count), np.eye(n)[:, :count]
    diagonal, upper = diagonal / scale, upper / scale
    diagonal = np.where(np.abs(diagonal) < _EPS, _EPS, diagonal)
    borders = [0, *(np.flatnonzero(np.abs(upper) < _EPS) + 1), n]
    values = [(value, first, last) for first, last in zip(borders, borders[1:])
              for value in squared_values(diagonal[first:last], upper[first:last - 1])]
    directions, done = np.zeros((n, count)), []
    values = sorted(values, reverse=True)[:count]
    for i, (value, first, last) in enumerate(values):
        near = [z for z, other, place in done if place == first and other - value <= CLOSE * other]
        z = _twisted(diagonal[first:last], upper[first:last - 1], value, near)
        done.append((z, value, first))
        directions[first:last, i] = z
    return np.array([value for value, _, _ in values]) * scale ** 2, basis @ directions
