"""Batched cluster assignment for multiple centroid sets whose positions may be approximate."""

from collections.abc import Iterator

import numpy as np

from soundshelf.kernels import lloyd
from soundshelf.kernels.leads import Screen

# Sized so that a batch of float32 distances stays in the CPU cache between passes.
_DISTANCES_PER_BATCH = 2**18
# Maximum number of label combinations aggregated in one pass.
_MAX_JOINT_LABELS = 8_192
_SINGLE_EPSILON = 2.0**-23
_SINGLE_TINY = 2.0**-126


def assign_approximate_labels(
    coarse_points: np.ndarray,
    centroids: np.ndarray,
    margins: np.ndarray,
    radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and an ambiguity mask for ``Screen.coarse`` points under each centroid set.

    Unambiguous labels are correct despite rounding, for any centroid positions within ``margins``.
    With margin m, a squared distance d * d changes by about 2 * d * m, which for any radius r is
    at most (d * d / r + r) * m. That is linear in d * d, so one matrix product gives all bounds.
    They are tightest when a set's entry in ``radii`` equals the distance to the nearest centroid.
    """
    n_sets, k, dim = centroids.shape
    # From here on, the axes are (centroid by descending margin, centroid set, point).
    order = np.argsort(-margins).T
    centroids, margins = (
        centroids[np.arange(n_sets), order],
        margins[np.arange(n_sets), order, None],
    )
    squared_norms = np.square(centroids).sum(axis=2, keepdims=True)
    radii = np.maximum(radii[:, None], 2 * margins) + _SINGLE_TINY
    factors = np.dstack(
        [-2 * centroids, np.ones_like(squared_norms), squared_norms]
    ) * (1 - margins / radii)
    factors[..., -1:] -= margins * radii
    # A centroid's scale and shift convert a lower bound to an upper bound, for it and all later ones.
    scale = (radii + margins) / (radii - margins)
    shift = (scale + 1) * margins * radii + margins**2
    group_starts = [
        start for start in (0, 1, 3) if start == 0 or (start < k and margins.any())
    ]
    centroid_ids = np.ascontiguousarray(order, np.min_scalar_type(k))[..., None]
    n_pruned, pruned_id_sum = np.empty(
        (2, n_sets, len(coarse_points)), centroid_ids.dtype
    )
    with np.errstate(over="ignore", invalid="ignore"):
        # Four times this sum exceeds every term, so it is infinite if any of them overflows.
        error = 4 * (
            coarse_points[:, -2]
            + np.float32((squared_norms + margins * radii).max() + _SINGLE_TINY)
        )
        error *= np.float32((scale.max() + 1) * (dim + 12) * _SINGLE_EPSILON / 4)
        factors, scale, shift = (
            array.astype(np.float32) for array in (factors, scale, shift)
        )
        factors, batch_size = factors.reshape(k * n_sets, -1), max(
            64, _DISTANCES_PER_BATCH // (k * n_sets)
        )
        for batch in _iter_slices(len(coarse_points), batch_size):
            lower, upper = (factors @ coarse_points[batch].T).reshape(
                k, n_sets, -1
            ), None
            for start, end in zip(group_starts, [*group_starts[1:], k]):
                group_min = (
                    lower[start:end].min(axis=0) if end > start + 1 else lower[start]
                )
                bound = group_min * scale[start]
                bound += shift[start]
                upper = bound if upper is None else np.minimum(upper, bound, out=upper)
            upper += error[batch]
            is_pruned = (lower > upper).view(np.uint8)
            n_pruned[:, batch] = is_pruned.sum(axis=0, dtype=centroid_ids.dtype)
            pruned_id_sum[:, batch] = (is_pruned * centroid_ids).sum(
                axis=0, dtype=centroid_ids.dtype
            )
    # The label is the only id missing from the pruned sum. This holds even with integer wraparound.
    return (
        centroid_ids.sum(axis=0, dtype=centroid_ids.dtype) - pruned_id_sum,
        n_pruned != k - 1,
    )


def assign_exact_labels(screen: Screen, centroids: np.ndarray) -> np.ndarray:
    """Return the labels from :func:`nearest` for each centroid set, using float32 if possible."""
    zero_margins = np.zeros(centroids.shape[:2])
    labels, is_ambiguous = assign_approximate_labels(
        screen.coarse, centroids, zero_margins, zero_margins[:, 0]
    )
    for set_labels, near_ties, set_centroids in zip(
        labels, map(np.flatnonzero, is_ambiguous), centroids
    ):
        set_labels[near_ties] = nearest(screen.points[near_ties], set_centroids)
    return labels


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index.

    Avoids a matrix product, whose rounding can depend on the other points in the batch.
    """
    labels = np.empty(len(points), np.intp)
    for batch in _iter_slices(
        len(points), max(1, _DISTANCES_PER_BATCH // centroids.size)
    ):
        labels[batch] = (
            np.square(points[batch, None] - centroids).sum(axis=2).argmin(axis=1)
        )
    return labels


def cluster_totals_by_set(
    points: np.ndarray, labels: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield the cluster totals for each row of ``labels``, aggregating several rows per pass."""
    sets_per_pass = max(
        1, int(np.log(min(_MAX_JOINT_LABELS, 1 + len(points) / 8)) / np.log(max(k, 2)))
    )
    for batch in _iter_slices(len(labels), sets_per_pass):
        shape = (k,) * len(labels[batch])
        joint_labels = np.ravel_multi_index(labels[batch], shape)
        joint_totals = lloyd.cluster_totals(points, joint_labels, k ** len(shape)).T
        for _ in shape:
            joint_totals = joint_totals.reshape(len(joint_totals), k, -1)
            yield joint_totals.sum(axis=2).T
            joint_totals = joint_totals.sum(axis=1)


def flows(
    points: np.ndarray, old_labels: np.ndarray, new_labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the change in cluster totals when points are reassigned from old to new labels."""
    points = np.asfortranarray(points)
    removed, added = (
        lloyd.cluster_totals(points, labels.astype(np.intp), k)
        for labels in (old_labels, new_labels)
    )
    return added - removed


def _iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))
