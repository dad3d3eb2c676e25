"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

For a shift s, the matrix minus s factors as L D Lᵀ with blocks of one or two
rows in D, and the signs of D tell how many eigenvalues lie above s
(Sylvester's law of inertia).  Bisection on those counts isolates each leading
eigenvalue; Rayleigh quotient iteration then converges cubically to it, and the
counts on both sides certify that it has the place it is numbered by.
"""

from __future__ import annotations

import numpy as np

# Keeps the growth of the pivots bounded (Bunch and Parlett).
PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` are greater than ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        r = int(diagonal.argmax())
        off = np.abs(np.tril(rest, -1))
        p, q = np.unravel_index(int(off.argmax()), off.shape)
        if max(diagonal[r], off[p, q]) == 0:
            return above
        rows = [r] if diagonal[r] >= PIVOT * off[p, q] else [int(q), int(p)]
        block, keep = rest[np.ix_(rows, rows)], np.delete(np.arange(len(rest)), rows)
        above += int(block[0, 0] > 0) if len(rows) == 1 else 1  # a block of two has one eigenvalue of each sign
        border = rest[np.ix_(keep, rows)]
        rest = rest[np.ix_(keep, keep)] - border @ np.linalg.solve(block, border.T)
        rest = (rest + rest.T) / 2
    return above


def _without(vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The unit vector along what ``found`` does not explain of ``vector``."""
    for _ in range(2):
        for other in found:
            vector = vector - (vector @ other) * other
        vector = vector / np.linalg.norm(vector)
    return vector


def _iterated(matrix: np.ndarray, start: float, found: list[np.ndarray], noise: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the shift ``start``, orthogonal to the vectors already found."""
    vector = _without(np.random.default_rng(len(found)).standard_normal(len(matrix)), found)
    shift = start
    for step in range(30):
        try:
            vector = _without(np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector), found)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += noise
            continue
        value = float(vector @ matrix @ vector)
        left = np.linalg.norm(matrix @ vector - value * vector)
        if left <= noise:
            break
        shift = value if step else start  # one more step at the isolated shift before it may move
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues, largest first, with unit eigenvectors as rows.

    Eigenvalues that rounding cannot tell from zero are left out. Equal
    eigenvalues get orthogonal vectors. The matrix has to fit the caller's memory.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    noise = bound * max(size, 8) * np.finfo(float).eps
    values, vectors = [], []
    positive = count_above(matrix, noise) if bound else 0
    counts: dict[float, int] = {noise: positive, bound + noise: 0}
    for number in range(1, min(most, positive) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            narrow = high - low <= 4 * noise
            if narrow or (counts[low], counts[high]) == (number, number - 1):
                value, vector = _iterated(matrix, (low + high) / 2, vectors, noise)
                if narrow or low < value <= high:
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), size)
