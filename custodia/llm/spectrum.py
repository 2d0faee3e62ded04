"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The pivots of the factorisation L D Lᵀ of `matrix - s` have the same signs as its eigenvalues (Sylvester), so one
factorisation counts the eigenvalues above s. Halving an interval by such counts isolates every leading
eigenvalue, Rayleigh quotient iteration finds it with its vector, and two more counts around the result prove its
number.
"""

from __future__ import annotations

import numpy as np

# Below this share of the matrix's norm, eigenvalues count as equal (ties) or as zero.
_TIE, _ZERO = 1e-12, 1e-13
# Diagonal pivots this much smaller than the largest entry would lose accuracy; two rows are taken at once then.
_PIVOT = (1 + np.sqrt(17)) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than `shift`."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        one = int(size.diagonal().argmax())
        row, column = divmod(int(size.argmax()), len(rest))
        if size[row, column] == 0:
            break
        chosen = [one] if size[one, one] >= _PIVOT * size[row, column] else [row, column]
        others = np.delete(np.arange(len(rest)), chosen)
        pivot, side = rest[np.ix_(chosen, chosen)], rest[np.ix_(others, chosen)]
        # A pivot of two rows has a small diagonal, so it has one eigenvalue of each sign.
        above += int(len(chosen) == 2 or pivot[0, 0] > 0)
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(pivot, side.T)
        rest = (rest + rest.T) / 2
    return above


def _isolated(matrix: np.ndarray, count: int, norm: float) -> list[tuple[float, float, int, int]]:
    """Intervals (low, high, above high, above low) that hold one leading eigenvalue, or equal ones, in falling order."""
    low, high = _ZERO * len(matrix) * norm, norm * (1 + 1e-9)
    waiting, found = [(low, high, 0, count_above(matrix, low))], []
    while waiting:
        low, high, first, last = waiting.pop()
        if first == last or first >= count:
            continue
        if last == first + 1 or high - low <= _TIE * norm:
            found.append((low, high, first, last))
            continue
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        waiting += [(low, middle, above, last), (middle, high, first, above)]
    return found


def _iterate(matrix: np.ndarray, shift: float, beside: np.ndarray, norm: float, follow: bool) -> tuple[float, np.ndarray]:
    """An eigenvalue near `shift` and its vector, at right angles to the rows `beside`.

    With `follow` the shift becomes the Rayleigh quotient after two steps, which converges cubically.
    """
    vector = np.random.default_rng(len(beside)).normal(size=len(matrix))
    value, best = shift, np.inf
    for step in range(60):
        try:
            vector = np.linalg.solve(matrix - (value if follow and step > 1 else shift) * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift, value = (s + 1e-15 * norm for s in (shift, value))
            continue
        vector -= beside.T @ (beside @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if step > 2 and (error < 1e-15 * norm or error >= best / 2 and best < 1e-12 * norm):
            break
        best = min(best, error)
    return value, vector


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest positive eigenvalues in falling order and their unit vectors as rows.

    Fewer if the matrix has fewer: what rounding cannot tell from zero is left out. Equal eigenvalues get vectors at
    right angles. The largest entry of every vector is positive.
    """
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))
    values, vectors = [], np.zeros((0, len(matrix)))
    if not norm:
        return np.zeros(0), vectors
    for low, high, first, last in _isolated(matrix, count, norm):
        if last > first + 1:
            same = vectors[:0]
            for _ in range(first, last):
                value, vector = _iterate(matrix, high, same, norm, follow=False)
                same = np.vstack([same, vector])
                values.append(value)
            vectors = np.vstack([vectors, same])
            continue
        while True:
            value, vector = _iterate(matrix, (low + high) / 2, vectors[:0], norm, follow=True)
            near = 4 * len(matrix) * np.finfo(float).eps * norm
            if count_above(matrix, value + near) <= first < count_above(matrix, value - near) and low - near <= value <= high + near:
                break
            if high - low <= _TIE * norm:
                raise ArithmeticError(f"eigenvalue {first + 1} was not found between {low} and {high}")
            # The iteration ended at a neighbour: start closer.
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) > first else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    vectors *= np.sign(np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], 1))
    return np.array(values[:count]), vectors[:count]
