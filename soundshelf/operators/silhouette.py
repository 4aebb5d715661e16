"""Silhouette widths (Rousseeuw, 1987) with plain Euclidean distances.

MLlib's evaluator uses squared distances, which gives different values. Unsquared distances cannot
be derived from per-cluster sums, so each point is compared with a bounded reference set (a panel):
either an entire sample, or a fixed number of representatives per cluster of the full catalog.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.kernels.arrays import (
    group_indices_by_value,
    make_squared_distance_fn,
    squared_norms,
    to_matrix,
)
from soundshelf.operators.clusters import compute_cluster_stats, with_centre_distance
from soundshelf.operators.ordering import with_row_numbers
from soundshelf.runtime import core_count, materialize_with_count

MAX_PANEL_ROWS = 1_000_000
STAND_INS = 512
_PAIRS_AT_ONCE = 250_000


class _Panel(NamedTuple):
    """Reference points sorted by label. ``sizes`` holds the full size of each cluster."""

    points: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, sizes: Mapping[int, int] | None = None) -> "_Panel":
        rows = rows.sort_by("label")
        labels, starts, counts = np.unique(
            rows["label"], return_index=True, return_counts=True
        )
        cluster_sizes = (
            counts if sizes is None else np.array([sizes[label] for label in labels])
        )
        return cls(to_matrix(rows["vector"]), labels, starts, counts, cluster_sizes)

    def widths(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute silhouette widths for points in the panel's clusters; NaN with one cluster."""
        if len(self.labels) < 2:
            return np.full(len(points), np.nan)
        mean_distances = np.vstack(list(self._distance_sums(points))) / self.members
        row_idx = np.arange(len(points))
        cluster_idx = np.searchsorted(self.labels, labels)
        size = self.sizes[cluster_idx]
        # The mean over a point's own cluster includes the point itself, at distance 0.
        intra_dist = (
            mean_distances[row_idx, cluster_idx] * size / np.maximum(size - 1, 1)
        )
        mean_distances[row_idx, cluster_idx] = np.inf
        inter_dist = mean_distances.min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        defined = (size > 1) & (max_dist > 0)
        return np.divide(
            inter_dist - intra_dist, max_dist, out=np.zeros(len(points)), where=defined
        )

    def _distance_sums(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, in chunks, each point's total distance to every cluster's reference points."""
        squared_distance_fn = make_squared_distance_fn(self.points)
        chunk_size = max(1, _PAIRS_AT_ONCE // len(self.points))
        for chunk in np.split(points, range(chunk_size, len(points), chunk_size)):
            squared = squared_distance_fn(chunk)
            # Subtract the matrix product's rounding error so identical points are at exactly 0.
            squared -= 2e-14 * squared_norms(chunk)[:, None]
            distances = np.sqrt(np.maximum(squared, 0, out=squared), out=squared)
            yield np.add.reduceat(distances, self.starts, axis=1)


def compute_sample_silhouette(
    sample: DataFrame, label: str, by: str | None = None
) -> DataFrame:
    """Add each row's exact silhouette ``width``, computed within the sample.

    A row in a singleton cluster has width 0. With a single cluster, widths are null.

    Args:
        by: An integer column that identifies each of several independent samples.
    """
    sample, count = materialize_with_count(
        sample.repartition(core_count(sample.sparkSession), "id")
    )
    _check_reference_size(count)
    sample_key = F.lit(0) if by is None else F.col(by)
    rows = sample.select(
        sample_key.alias("which"), F.col(label).alias("label"), "vector"
    ).toArrow()
    panels = {
        key: _Panel.of(rows.take(indices))
        for key, indices in group_indices_by_value(rows["which"].to_numpy()).items()
    }
    return _with_silhouette_widths(sample, label, sample_key, panels)


def estimate_silhouette(
    points: DataFrame, label: str, width: int, stand_ins: int = STAND_INS
) -> DataFrame:
    """Add an estimated silhouette ``width`` to every labelled point, in linear time.

    Each cluster is represented by a systematic sample of ``stand_ins`` members, ordered by distance
    from the centroid. That distance explains most of a member's distance to any other point, so
    this is far more accurate than random sampling. Smaller clusters are used in full.
    """
    cluster_stats = compute_cluster_stats(points, label, width)
    sizes = {cluster.label: cluster.size for cluster in cluster_stats}
    _check_reference_size(sum(min(size, stand_ins) for size in sizes.values()))
    members = with_centre_distance(
        points.select("id", label, "vector"), label, cluster_stats
    )
    ranked = with_row_numbers(members, [label], ["distance", "id"])

    def count_sampled_up_to(position: str) -> Column:
        return F.expr(f"(2 * ({position}) * {stand_ins} + total) div (2 * total)")

    sampled = ranked.filter(
        count_sampled_up_to("before + 1") > count_sampled_up_to("before")
    )
    panel = _Panel.of(
        sampled.select(F.col(label).alias("label"), "vector").toArrow(), sizes
    )
    return _with_silhouette_widths(
        points.filter(F.col(label).isNotNull()), label, F.lit(0), {0: panel}
    )


def _check_reference_size(rows: int) -> None:
    if rows > MAX_PANEL_ROWS:
        raise ValueError(
            f"{rows:,} points to measure against; at most {MAX_PANEL_ROWS:,} can be"
        )


def _with_silhouette_widths(
    points: DataFrame, label: str, sample_key: Column, panels: Mapping[int, _Panel]
) -> DataFrame:
    panel_tuples = {key: tuple(panel) for key, panel in panels.items()}
    panels_bc = points.sparkSession.sparkContext.broadcast(panel_tuples)

    @F.arrow_udf("double")
    def compute_width(keys: pa.Array, labels: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        widths = np.empty(len(keys))
        for key, idx in group_indices_by_value(keys.to_numpy()).items():
            widths[idx] = _Panel(*panels_bc.value[key]).widths(
                matrix[idx], labels.to_numpy()[idx]
            )
        return pa.array(widths, mask=np.isnan(widths))

    return points.withColumn("width", compute_width(sample_key, label, "vector"))
