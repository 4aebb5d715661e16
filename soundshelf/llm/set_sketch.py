"""SetSketch: a mergeable, locality-sensitive sketch for sets (Ertl, 2021).

Each element generates an exponentially distributed value for every register. A register keeps the
minimum, quantised to an exponentially spaced grid and stored as its negated logarithm. The sketch
of a union is therefore the element-wise maximum of the sketches, and the probability that two sets
match in a register approximates their Jaccard similarity.
"""

import numpy as np

from soundshelf.llm.texts import GOLDEN_GAMMA, Ragged, mix64

REGISTER = np.dtype("<u2")
# With this base and rate, 16-bit registers are enough for any practical cardinality.
BASE = 1.001
RATE = 20.0
_POINTS_PER_BATCH = 2**18
_BISECTIONS = 12


def sketch_sets(sets: Ragged, n_registers: int) -> np.ndarray:
    """Compute the registers for each set of 64-bit hashes. An empty set has all-zero registers.

    An element's values are the points of a Poisson process, each assigned to a random register.
    The points are increasing, so an element can be dropped once it exceeds the largest register
    minimum of its set. With n elements and m registers, this takes about n + m log m points rather
    than n * m.
    """
    minima = np.full((len(sets.sizes), n_registers), np.inf, np.float32)
    elements, set_idx = sets.values, sets.owners
    last_points = np.zeros(len(elements), np.float32)
    n_drawn = 0
    while len(elements):
        n_steps = max(1, min(n_drawn // 2, _POINTS_PER_BATCH // len(elements)))
        steps = np.arange(n_drawn + 1, n_drawn + n_steps + 1, dtype=np.uint64)
        bits = mix64(elements + steps[:, None] * GOLDEN_GAMMA)
        points = -np.log1p((bits >> 32).view(np.int64) * -(2.0**-32)).astype(np.float32)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register_idx = ((bits & 0xFFFFFFFF) * np.uint64(n_registers) >> 32).view(
            np.int64
        )
        np.minimum.at(
            minima.ravel(),
            (set_idx * n_registers + register_idx).ravel(),
            points.ravel(),
        )
        active = points[-1] < minima.max(axis=1)[set_idx]
        elements = elements[active]
        set_idx = set_idx[active]
        last_points = points[-1][active]
        n_drawn += n_steps
    with np.errstate(divide="ignore"):
        levels = 1 - np.log(minima.astype(float) / (n_registers * RATE)) / np.log(BASE)
    return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def estimate_cardinality(registers: np.ndarray) -> np.ndarray:
    """Estimate the set cardinality from each row of registers."""
    total = (BASE ** -registers.astype(float)).sum(axis=1)
    return registers.shape[1] * (1 - 1 / BASE) / (RATE * np.log(BASE) * total)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard estimate for each pair of rows. Sets must be non-empty.

    The likelihood uses the number of registers where the left sketch is higher, lower and equal.
    Combined with the set sizes, these are more informative than the equal count alone. The
    log-likelihood is concave, so its maximum is found by bisection on the derivative.
    """
    n_higher = (left > right).sum(axis=1)
    n_lower = (left < right).sum(axis=1)
    n_equal = left.shape[1] - n_higher - n_lower
    left_share = left_sizes / (left_sizes + right_sizes)
    right_share = 1 - left_share

    def compute_prob_higher(
        share: np.ndarray, other_share: np.ndarray, jaccard: np.ndarray
    ) -> tuple:
        """Return the probability that one set's register exceeds the other's, and its derivative."""
        log_arg = 1 - (share - other_share * jaccard) * (1 - 1 / BASE)
        return -np.log(log_arg) / np.log(BASE), -other_share * (1 - 1 / BASE) / (
            log_arg * np.log(BASE)
        )

    low = np.zeros(len(left))
    high = np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        p_higher, dp_higher = compute_prob_higher(left_share, right_share, mid)
        p_lower, dp_lower = compute_prob_higher(right_share, left_share, mid)
        slope = n_higher * dp_higher / p_higher + n_lower * dp_lower / p_lower
        is_increasing = slope > n_equal * (dp_higher + dp_lower) / (
            1 - p_higher - p_lower
        )
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return (low + high) / 2
