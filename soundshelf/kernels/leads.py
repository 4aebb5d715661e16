"""Triangle-inequality bounds that skip most distance computations in a k-means iteration.

A point's *margin* (stored in ``leads``) is the distance to its second-nearest centroid minus the
distance to its nearest. When centroids move, the margin decreases by at most the shift of the
assigned centroid plus the largest shift of any other. The label cannot change while the margin
stays positive (Hamerly, "Making k-means even faster", 2010).
"""

from typing import NamedTuple

import numpy as np

from soundshelf.kernels import lloyd
from soundshelf.kernels.arrays import squared_norms

# Margins are quantized to one byte, rounding down, in units of this fraction of the block's mean.
_UNIT_FRACTION = 1 / 128
# Rounding error allowed for in a margin, relative to the largest centroid norm.
_ROUNDING_TOLERANCE = 1e-7
# Sized so that a batch of float32 distances stays in the CPU cache between passes.
_DISTANCES_PER_BATCH = 2**17
_SINGLE_EPSILON = 2.0**-23
_SINGLE_TINY = 2.0**-126


class Measured(NamedTuple):
    """Points with their cluster labels and margins (exact values or lower bounds)."""

    points: np.ndarray
    labels: np.ndarray
    leads: np.ndarray

    @classmethod
    def against(cls, points: np.ndarray, centroids: np.ndarray) -> "Measured":
        """Compute exact labels and margins from all point-to-centroid distances."""
        distances = lloyd.relative_distances(points, centroids)
        labels, nearest = lloyd.argmin_and_min(distances)
        distances.put(labels * len(points) + np.arange(len(points)), np.inf)
        top_two = np.array([nearest, distances.min(axis=0)])
        top_two += squared_norms(points)
        np.sqrt(np.maximum(top_two, 0, out=top_two), out=top_two)
        return cls(points, labels, top_two[1] - top_two[0])

    @classmethod
    def from_bytes(cls, data: bytes, n_dims: int) -> "Measured":
        """Deserialize any number of concatenated :meth:`to_bytes` outputs."""
        rows = np.frombuffer(data).reshape(-1, n_dims + 2)
        return cls(rows[:, :n_dims], rows[:, -2].astype(np.intp), rows[:, -1].copy())

    def to_bytes(self) -> bytes:
        return np.column_stack(self).tobytes()

    def follow(
        self, old_centroids: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Update labels and margins in place after the centroids move.

        Returns:
            The change in cluster totals and the number of points whose distances were recomputed.
        """
        self.leads[:] -= max_margin_decreases(old_centroids, centroids)[self.labels]
        rows = np.flatnonzero(self.leads <= 0)
        updated = Measured.against(self.points[rows], centroids)
        deltas = updated.change_from(self.labels[rows], len(centroids))
        self.labels[rows], self.leads[rows] = updated.labels, updated.leads
        return deltas, len(rows)

    def change_from(self, old_labels: np.ndarray, k: int) -> np.ndarray:
        """Return the change in cluster totals from ``old_labels`` to the current labels."""
        changed = np.flatnonzero(self.labels != old_labels)
        return _cluster_total_deltas(
            self.points[changed], old_labels[changed], self.labels[changed], k
        )


class Screen(NamedTuple):
    """Points with a float32 copy, ``coarse``, that is precise enough to label nearly all of them.

    Each coarse row holds the coordinates, the squared norm and a 1, so one matrix product gives
    squared distances. Points whose label could depend on rounding fall back to full precision.
    """

    points: np.ndarray
    coarse: np.ndarray

    @classmethod
    def of(cls, points: "np.ndarray | Screen") -> "Screen":
        if isinstance(points, cls):
            return points
        coarse = np.ones((len(points), points.shape[1] + 2), np.float32)
        with np.errstate(over="ignore"):
            coarse[:, :-2], coarse[:, -2] = points, squared_norms(points)
        return cls(points, coarse)

    def measure(
        self, rows: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exact labels and tight lower bounds on the margins for the points in ``rows``."""
        with np.errstate(over="ignore", invalid="ignore"):
            labels, margins = self._estimate(rows, centroids)
        if len(ambiguous := np.flatnonzero(~(margins > 0))):
            _, labels[ambiguous], margins[ambiguous] = Measured.against(
                self.points[rows[ambiguous]], centroids
            )
        return labels, margins

    def _estimate(
        self, rows: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate labels and margins net of rounding error. A positive margin proves the label."""
        (k, n_dims), sq_norms = centroids.shape, squared_norms(centroids)
        factors = np.ones((k, n_dims + 2), np.float32)
        factors[:, :-2], factors[:, -1] = -2 * centroids, sq_norms
        # Floats sort like their bit patterns, so pack the centroid index into the low-order bits.
        label_mask = 2 ** (k - 1).bit_length() - 1
        centroid_ids = np.arange(k, dtype=np.int32)[:, None]
        top_two = np.empty((2, len(rows)), np.int32)
        error = np.empty(len(rows), np.float32)
        batch_size = max(1, _DISTANCES_PER_BATCH // k)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            coarse = self.coarse.take(rows[batch], axis=0)
            packed = (factors @ coarse.T).view(np.int32)
            packed &= ~label_mask
            packed |= centroid_ids
            offset = packed.min(axis=0, out=top_two[0, batch]) + 1
            # Wrap the nearest centroid around to the largest unsigned value so min() skips it.
            packed -= offset
            top_two[1, batch] = (
                packed.view(np.uint32).min(axis=0).view(np.int32) + offset
            )
            error[batch] = coarse[:, -2]
        labels, (nearest, second_nearest) = top_two[0] & label_mask, top_two.view(
            np.float32
        )
        # Four times this sum exceeds every term above, so it is infinite if any of them overflowed.
        error += np.float32(sq_norms.max()) + _SINGLE_TINY
        error *= 4
        error *= (n_dims + 10 + 2 * label_mask) * _SINGLE_EPSILON / 4
        return labels, (
            np.sqrt(second_nearest - error) - np.sqrt(nearest + error)
        ).astype(float)


class BlockSummary(NamedTuple):
    """A block's per-cluster ``totals`` and its ``borderline`` points.

    All other points have a margin of at least ``safe_lead``. ``affordable`` estimates the margin
    threshold at which the number of borderline points reaches its limit.
    """

    totals: np.ndarray
    borderline: Measured
    safe_lead: float
    affordable: float
    measured: int


class Bounds(NamedTuple):
    """Per-block state that a run stores after a full distance pass, about two bytes per point."""

    totals: np.ndarray
    unit: np.float64
    labels: np.ndarray
    leads: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray | Screen, centroids: np.ndarray) -> "Bounds":
        screen = Screen.of(points)
        labels, margins = screen.measure(np.arange(len(screen.points)), centroids)
        unit = np.float64(
            _UNIT_FRACTION * mean if 0 < (mean := margins.mean()) < np.inf else 1
        )
        labels = labels.astype(np.min_scalar_type(len(centroids)))
        membership = np.arange(len(centroids), dtype=labels.dtype)[:, None] == labels
        totals = _weighted_totals(membership, screen.points)
        return cls(
            totals, unit, labels, np.minimum(margins / unit, 255).astype(np.uint8)
        )

    @classmethod
    def from_bytes(cls, data: bytes, n_points: int, k: int, n_dims: int) -> "Bounds":
        header = np.frombuffer(data, count=k * (n_dims + 1) + 1)
        labels = np.frombuffer(data, np.min_scalar_type(k), n_points, header.nbytes)
        margins = np.frombuffer(data, np.uint8, n_points, header.nbytes + labels.nbytes)
        return cls(header[:-1].reshape(k, -1), header[-1], labels, margins)

    def to_bytes(self) -> bytes:
        return b"".join(field.tobytes() for field in self)

    def tally(
        self,
        points: np.ndarray | Screen,
        centroids: np.ndarray,
        margin_decreases: np.ndarray,
        safe_margin: float,
        max_borderline: int,
    ) -> BlockSummary:
        """Summarize the block for updated centroids, recomputing only points with small margins.

        Args:
            points: The block's points. Runs over the same block should share its :class:`Screen`.
            margin_decreases: The :func:`max_margin_decreases` since these bounds were computed.
            safe_margin: Points with a smaller margin are returned as borderline, up to
                ``max_borderline`` of them.
        """
        screen = Screen.of(points)
        thresholds = np.minimum(
            (margin_decreases + safe_margin) / self.unit, 255
        ).astype(np.uint8)
        rows = np.flatnonzero(self.leads <= thresholds.take(self.labels))
        old_labels, (labels, margins) = self.labels.take(rows), screen.measure(
            rows, centroids
        )
        if np.count_nonzero(margins < safe_margin) > max_borderline:
            safe_margin = np.partition(margins, max_borderline)[max_borderline]
        low_margin = np.flatnonzero(margins < safe_margin)
        changed = np.flatnonzero(labels != old_labels)
        reassigned = screen.points.take(rows[changed], axis=0)
        totals = self.totals + _cluster_total_deltas(
            reassigned, old_labels[changed], labels[changed], len(centroids)
        )
        borderline = Measured(
            screen.points.take(rows[low_margin], axis=0),
            labels[low_margin],
            margins[low_margin],
        )
        return BlockSummary(
            totals, borderline, safe_margin, self._affordable(max_borderline), len(rows)
        )

    def _affordable(self, max_borderline: int) -> float:
        """Estimate the margin that ``max_borderline`` points fall below.

        Only the smallest margins are included in the histogram.
        """
        cutoff = 1
        while (
            np.count_nonzero(is_small := self.leads <= cutoff) < max_borderline
            and cutoff < 255
        ):
            cutoff = 2 * cutoff + 1
        cum_counts = np.append(0, np.bincount(self.leads.compress(is_small)).cumsum())
        return self.unit * np.interp(
            max_borderline - 0.5, cum_counts, np.arange(len(cum_counts))
        )


def max_margin_decreases(
    old_centroids: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return, per cluster, an upper bound on the margin decrease caused by a centroid update."""
    shifts = np.sqrt(squared_norms(centroids - old_centroids))
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    tolerance = _ROUNDING_TOLERANCE * np.sqrt(squared_norms(centroids).max())
    return shifts + np.where(shifts == largest, second_largest, largest) + tolerance


def _cluster_total_deltas(
    points: np.ndarray, old_labels: np.ndarray, new_labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the change in cluster totals when ``points`` are reassigned to ``new_labels``."""
    clusters = np.arange(k, dtype=np.min_scalar_type(k))[:, None]
    membership_deltas = np.subtract(
        clusters == new_labels, clusters == old_labels, dtype=np.int8
    )
    return _weighted_totals(membership_deltas, points)


def _weighted_totals(weights: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return, per row of ``weights``, the points' weighted sum followed by their total weight."""
    totals = np.zeros((len(weights), points.shape[1] + 1))
    batch_size = max(1, _DISTANCES_PER_BATCH // (4 * len(weights)))
    for start in range(0, len(points), batch_size):
        batch_weights = weights[:, start : start + batch_size].astype(float)
        totals[:, :-1] += batch_weights @ points[start : start + batch_size]
        totals[:, -1] += batch_weights.sum(axis=1)
    return totals
