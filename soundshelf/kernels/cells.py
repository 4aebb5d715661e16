"""K-d tree partitioning of a vector space into cells with similar point counts."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Minimum fraction of points on each side of a variance-based split.
_MIN_SPLIT_FRACTION = 0.125


class Cells(NamedTuple):
    """A k-d tree stored as flat arrays. Each leaf is a cell, identified by its array index.

    Node ``i`` routes a point to node ``low[i]`` if coordinate ``axis[i]`` is at most ``cut[i]``,
    and to ``low[i] + 1`` otherwise; ``low`` is 0 for a leaf. If ``grouped`` is set, coordinate 0 is
    a group id: the tree splits on it first, and searches never cross those splits.
    """

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    grouped: bool

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        cell_size: int,
        grouped: bool = False,
        along_gaps: bool = False,
    ) -> "Cells":
        """Split until each cell has at most ``cell_size`` points or only identical points.

        Splits are at the median by default. ``along_gaps`` uses variance-based splits, which give
        less balanced cells but leave fewer points near a boundary.
        """
        find_split = _find_variance_split if along_gaps else _find_median_split
        nodes, queue = [], [np.arange(len(points))]
        while len(nodes) < len(queue):
            rows = queue[len(nodes)]
            split = find_split(points[rows], grouped) if len(rows) > cell_size else None
            if split is None:
                nodes.append((0, 0.0, 0))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(queue)))
            is_left = points[rows, axis] <= threshold
            queue += [rows[is_left], rows[~is_left]]
        axes, thresholds, lefts = zip(*nodes)
        return cls(
            np.array(axes, np.int32),
            np.array(thresholds),
            np.array(lefts, np.int32),
            grouped,
        )

    def subdivided(self, subtrees: Mapping[int, "Cells"]) -> "Cells":
        """Return a copy of the tree with each cell in ``subtrees`` replaced by its subtree."""
        axes = [self.axis.copy()]
        thresholds = [self.cut.copy()]
        lefts = [self.low.copy()]
        n_nodes = len(self.low)
        for cell, subtree in subtrees.items():
            shifted = np.where(subtree.low > 0, subtree.low + n_nodes - 1, 0).astype(
                np.int32
            )
            for chunks, values in (
                (axes, subtree.axis),
                (thresholds, subtree.cut),
                (lefts, shifted),
            ):
                chunks[0][cell] = values[0]
                chunks.append(values[1:])
            n_nodes += len(shifted) - 1
        return Cells(
            np.concatenate(axes),
            np.concatenate(thresholds),
            np.concatenate(lefts),
            self.grouped,
        )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell containing each point."""
        return self.locate_with_depth(points)[0]

    def locate_with_depth(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cell and its distance to the nearest cell boundary.

        This is a lower bound on the distance to any point of the same group in another cell.
        """
        nodes = np.zeros(len(points), np.int32)
        boundary_dist = np.full(len(points), np.inf)
        rows = np.arange(len(points))
        while len(rows := rows[self.low[nodes[rows]] > 0]):
            current = nodes[rows]
            signed_dist = points[rows, self.axis[current]] - self.cut[current]
            nodes[rows] = self.low[current] + (signed_dist > 0)
            if self.grouped:
                signed_dist[self.axis[current] == 0] = np.inf
            boundary_dist[rows] = np.minimum(boundary_dist[rows], np.abs(signed_dist))
        return nodes, boundary_dist

    def around(
        self, points: np.ndarray, radius: np.ndarray, radius_scale: float = 1.0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the points outside it that lie within ``reach * radius`` of it.

        ``radius`` is read as the walk goes on, so lowering it in place skips further cells.
        """
        own_cells = self.locate(points)
        padded_scale = radius_scale * (1 + 1e-9)
        stack = [(0, np.arange(len(points)), np.zeros(len(points)), {})]
        while stack:
            node, rows, squared_dist, bounds = stack.pop()
            in_range = squared_dist <= (radius[rows] * padded_scale) ** 2
            if self.low[node] == 0:
                nearby_rows = rows[in_range & (own_cells[rows] != node)]
                if len(nearby_rows):
                    yield node, nearby_rows
                continue
            rows = rows[in_range]
            squared_dist = squared_dist[in_range]
            if len(rows) == 0:
                continue
            axis = int(self.axis[node])
            threshold = self.cut[node]
            left = int(self.low[node])
            x = points[rows, axis]
            if self.grouped and axis == 0:
                for child, mask in ((left, x <= threshold), (left + 1, x > threshold)):
                    stack.append((child, rows[mask], squared_dist[mask], bounds))
                continue
            start, end = bounds.get(axis, (-np.inf, np.inf))
            axis_term = (x - np.clip(x, start, end)) ** 2
            for child, span in (
                (left, (start, threshold)),
                (left + 1, (threshold, end)),
            ):
                child_squared_dist = squared_dist + (
                    (x - np.clip(x, *span)) ** 2 - axis_term
                )
                stack.append((child, rows, child_squared_dist, {**bounds, axis: span}))


def _find_median_split(points: np.ndarray, grouped: bool) -> tuple[int, float] | None:
    """Return the highest-variance axis and a near-median threshold with points on both sides."""
    offsets = points - points[0]
    varying = offsets.any(axis=0)
    if not varying.any():
        return None
    variances = np.where(varying, offsets.var(axis=0), -1.0)
    axis = 0 if grouped and varying[0] else int(variances.argmax())
    values = np.sort(points[:, axis])
    candidates = np.flatnonzero(values[1:] > values[:-1])
    index = candidates[np.abs(candidates + 1 - len(values) / 2).argmin()]
    return axis, _split_midpoint(values[index], values[index + 1])


def _find_variance_split(points: np.ndarray, grouped: bool) -> tuple[int, float] | None:
    """Return the split that maximizes explained variance.

    On a skewed axis, a median split would fall in the densest region.
    """
    values = np.sort(points, axis=0)
    n_left = np.arange(1, len(values))[:, None]
    n_right = len(values) - n_left
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(n_left, n_right) >= _MIN_SPLIT_FRACTION * len(values)
    )
    if not is_valid.any() or (grouped and values[0, 0] < values[-1, 0]):
        return _find_median_split(points, grouped)
    gains = (values - values.mean(axis=0)).cumsum(axis=0)[:-1] ** 2 / (n_left * n_right)
    index, axis = np.unravel_index(
        np.where(is_valid, gains, -1.0).argmax(), is_valid.shape
    )
    return int(axis), _split_midpoint(values[index, axis], values[index + 1, axis])


def _split_midpoint(low: float, high: float) -> float:
    midpoint = low / 2 + high / 2
    return midpoint if low <= midpoint < high else low
