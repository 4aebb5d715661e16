"""Cluster statistics and metrics for comparing clusterings.

Aggregation runs in Spark; only one row per cluster is collected to the driver.
"""

from collections.abc import Sequence
from itertools import groupby
from math import comb
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.functions.vectors import mean_vector, squared_distance, total_variance
from soundshelf.runtime import collect_bounded, create_small_df

MAX_CLUSTERS = 100_000
# Upper bound on the floating-point error from averaging the same points in different orders.
_CENTRE_TOLERANCE = 1e-12


class ClusterStats(NamedTuple):
    """A cluster's size, centroid and scatter (root-mean-square distance to the centroid)."""

    label: int
    size: int
    centre: list[float]
    scatter: float


class ClusterOverlap(NamedTuple):
    """The label of a cluster's least separated neighbour, and their Davies-Bouldin ratio."""

    label: int | None
    ratio: float | None


def compute_cluster_stats(
    points: DataFrame, label_col: str, dim: int
) -> list[ClusterStats]:
    """Compute per-cluster statistics, sorted by label, from vectors of length ``dim``."""
    return compute_cluster_stats_by_group(
        points.withColumn("_all", F.lit(0)), "_all", label_col, dim
    ).get(0, [])


def compute_cluster_stats_by_group(
    points: DataFrame, by: str, label_col: str, dim: int
) -> dict[int, list[ClusterStats]]:
    """Like :func:`compute_cluster_stats`, with one clustering per value of the ``by`` column."""
    stats_df = (
        points.filter(F.col(label_col).isNotNull())
        .groupBy(by, label_col)
        .agg(
            F.count("*"),
            mean_vector("vector", dim),
            F.sqrt(total_variance("vector", dim)),
        )
    )
    rows = sorted(collect_bounded(stats_df, MAX_CLUSTERS, "clusters"))
    return {
        key: [ClusterStats(*row[1:]) for row in group]
        for key, group in groupby(rows, lambda r: r[0])
    }


def with_centre_distance(
    points: DataFrame, label_col: str, clusters: Sequence[ClusterStats]
) -> DataFrame:
    """Return the labelled points with the ``distance`` from each to its cluster's centroid."""
    centroids = create_small_df(
        points.sparkSession,
        [(cluster.label, cluster.centre) for cluster in clusters],
        f"{label_col} int, _centre array<double>",
    )
    distance = F.sqrt(squared_distance(F.col("vector"), F.col("_centre")))
    return (
        points.join(F.broadcast(centroids), label_col)
        .withColumn("distance", distance)
        .drop("_centre")
    )


def find_worst_overlaps(clusters: Sequence[ClusterStats]) -> list[ClusterOverlap]:
    """Find each cluster's highest Davies-Bouldin ratio (summed scatters / centroid distance).

    Clusters with the same centroid are not compared. Ties go to the smaller label.
    """
    centroids = np.array([cluster.centre for cluster in clusters])
    scatters = np.array([cluster.scatter for cluster in clusters])
    overlaps = []
    for cluster in clusters:
        distances = np.linalg.norm(centroids - cluster.centre, axis=1)
        others = np.flatnonzero(distances > _CENTRE_TOLERANCE)
        if len(others) == 0:
            overlaps.append(ClusterOverlap(None, None))
            continue
        ratios = (cluster.scatter + scatters[others]) / distances[others]
        worst_idx = ratios.round(12).argmax()
        overlaps.append(
            ClusterOverlap(clusters[others[worst_idx]].label, float(ratios[worst_idx]))
        )
    return overlaps


def davies_bouldin_index(overlaps: Sequence[ClusterOverlap]) -> float | None:
    """Return the mean of the clusters' worst ratios (Davies and Bouldin, 1979). Lower is better."""
    ratios = [overlap.ratio for overlap in overlaps if overlap.ratio is not None]
    return fmean(ratios) if ratios else None


def build_contingency_matrix(
    df: DataFrame, first_col: str, second_col: str, k: int
) -> np.ndarray:
    """Count records per pair of labels from 1 to ``k``. ``first_col`` indexes the matrix rows."""
    valid_df = df.filter(
        F.col(first_col).between(1, k) & F.col(second_col).between(1, k)
    )
    contingency = np.zeros((k, k), np.int64)
    for a, b, count in valid_df.groupBy(first_col, second_col).count().collect():
        contingency[a - 1, b - 1] = count
    return contingency


def adjusted_rand_index(contingency: np.ndarray) -> float:
    """Compute the adjusted Rand index of two clusterings from their contingency matrix.

    The index is 1 for identical clusterings and close to 0 for independent ones.
    """

    def count_pairs(sizes: np.ndarray) -> int:
        return sum(comb(size, 2) for size in np.ravel(sizes).tolist())

    pairs_ab = count_pairs(contingency)
    total_pairs = count_pairs(contingency.sum())
    pairs_a = count_pairs(contingency.sum(axis=1))
    pairs_b = count_pairs(contingency.sum(axis=0))
    denominator = (pairs_a + pairs_b) * total_pairs - 2 * pairs_a * pairs_b
    return (
        2 * (pairs_ab * total_pairs - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )


def align_cluster_labels(counts: np.ndarray) -> list[int]:
    """Map each new cluster to an old label, maximizing the number of rows that keep their label.

    ``counts`` is a contingency matrix with old labels as rows. Uses cycle cancelling: starting
    from any assignment, labels are rotated along positive-gain cycles until none remains, at which
    point the assignment is optimal.
    """
    labels = np.arange(len(counts))
    while cycle := _find_positive_cycle(
        counts[labels].T - counts[labels].diagonal()[:, None]
    ):
        labels[cycle] = labels[np.roll(cycle, -1)]
    return (labels + 1).tolist()


def _find_positive_cycle(gain: np.ndarray) -> list[int]:
    """Find a cycle with positive total gain using Bellman-Ford, or return an empty list.

    ``gain[i, j]`` is the gain from giving cluster ``i`` the label of cluster ``j``.
    """
    k = len(gain)
    best_gains = np.zeros(k, np.int64)
    successor = np.arange(k)
    for _ in range(k):
        path_gains = gain + best_gains
        improved = path_gains.max(axis=1) > best_gains
        if not improved.any():
            return []
        successor[improved] = path_gains.argmax(axis=1)[improved]
        best_gains = path_gains.max(axis=1)
    # A path that still improves after k iterations must lead into a positive cycle.
    path = [int(improved.argmax())]
    while (next_node := int(successor[path[-1]])) not in path:
        path.append(next_node)
    return path[path.index(next_node) :]
