"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

The spectrum is cut into intervals whose ends lie in gaps.  For each one, solves with the
shifted matrix at points of a circle around the interval are summed up, which leaves only the
directions of the eigenvalues inside; a small projected problem (Rayleigh-Ritz) then gives
the pairs.  The signs of a symmetric elimination (inertia) tell how many there must be.
"""

from __future__ import annotations

import numpy as np

POINTS = 8
TURNS = 40
# Eigenvalues sought at a time.
SLICE = 16


def count_above(matrix: np.ndarray, bound: float) -> int:
    """Number of eigenvalues above ``bound``: the positive pivots of a symmetric elimination."""
    left = matrix - bound * np.eye(len(matrix))
    positive = 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        i = int(diagonal.argmax())
        off = np.abs(left - np.diag(np.diag(left)))
        j, k = np.unravel_index(int(off.argmax()), off.shape)
        if diagonal[i] >= 0.64 * off[j, k]:
            if diagonal[i] == 0:
                break
            chosen = [i]
            positive += left[i, i] > 0
        else:
            # A two by two pivot with a small diagonal has one eigenvalue of each sign.
            chosen = [j, k]
            positive += 1
        rest = np.delete(np.arange(len(left)), chosen)
        across = left[np.ix_(rest, chosen)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(chosen, chosen)], across.T)
        left = (left + left.T) / 2
    return int(positive)


def gap_near(matrix: np.ndarray, low: float, high: float) -> float | None:
    """A point between ``low`` and ``high`` with no eigenvalue close to it."""
    room = 1e-4 * (high - low)
    for share in (0.5, 0.55, 0.45, 0.62, 0.38, 0.7, 0.3, 0.8, 0.2):
        point = low + share * (high - low)
        if count_above(matrix, point - room) == count_above(matrix, point + room):
            return point
    return None


def in_interval(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """An orthonormal basis of the ``count`` eigenvectors whose eigenvalues lie between the ends."""
    n = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    circle = np.exp(1j * np.pi / 2 * (nodes + 1))
    basis = rng.standard_normal((n, min(n, count + max(count // 2, 8))))
    tolerance = 64 * np.finfo(float).eps * np.abs(matrix).sum(1).max()
    best, error = None, np.inf
    for _ in range(TURNS):
        # The lower half circle gives the conjugate values, so real parts are enough.
        sums = np.zeros_like(basis)
        for point, weight in zip(circle, weights):
            solved = np.linalg.solve((centre + radius * point) * np.eye(n) - matrix, basis.astype(complex))
            sums += weight / 2 * (radius * point * solved).real
        ortho = np.linalg.qr(sums)[0]
        values, turn = np.linalg.eigh(ortho.T @ matrix @ ortho)
        basis = ortho @ turn
        inside = np.flatnonzero((values > low) & (values < high))
        if len(inside) != count:
            continue
        found = basis[:, inside]
        now = np.linalg.norm(matrix @ found - found * values[inside], axis=0).max(initial=0.0)
        if now < error:
            best, error = found, now
        if now <= tolerance:
            break
    if best is None or error > 1e4 * tolerance:
        raise ArithmeticError(f"no {count} eigenvalues found between {low} and {high}")
    return best


def largest(matrix: np.ndarray, count: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues above ``floor``, falling, and their unit vectors as columns."""
    top = float(np.abs(matrix).sum(1).max(initial=0.0)) * 1.01
    if not len(matrix) or top <= floor:
        return np.zeros(0), np.zeros((len(matrix), 0))
    rng = np.random.default_rng(0)
    above = {floor: count_above(matrix, floor), top: 0}
    want = min(count, above[floor])
    found: list[np.ndarray] = []
    todo = [(floor, top)]
    while todo and sum(f.shape[1] for f in found) < want:
        low, high = todo.pop()
        inside = above[low] - above[high]
        if not inside:
            continue
        # A narrow interval without a gap holds a cluster, which is taken whole.
        point = gap_near(matrix, low, high) if inside > SLICE and high - low > 1e-9 * top else None
        if point is None:
            found.append(in_interval(matrix, low, high, inside, rng))
        else:
            above[point] = count_above(matrix, point)
            todo += [(low, point), (point, high)]
    # One last projection makes vectors of different intervals orthogonal to full precision.
    ortho = np.linalg.qr(np.concatenate([np.zeros((len(matrix), 0)), *found], axis=1))[0]
    values, turn = np.linalg.eigh(ortho.T @ matrix @ ortho)
    order = np.argsort(-values)[:want]
    return values[order], (ortho @ turn)[:, order]
