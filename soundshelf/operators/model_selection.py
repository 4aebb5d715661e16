"""Evaluate k-means models over a range of k and select the best one."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.kernels import lloyd
from soundshelf.kernels.arrays import group_indices_by_value, to_matrix
from soundshelf.operators.clusters import (
    davies_bouldin_index,
    compute_cluster_stats_by_group,
    find_worst_overlaps,
)
from soundshelf.operators.kmeans import Clustering, KMeansSettings, PointBlocks
from soundshelf.operators.sampling import draw_independent_samples
from soundshelf.operators.silhouette import compute_sample_silhouette
from soundshelf.runtime import run_concurrently, materialize, prefetch_batches

METRIC_SAMPLE_SIZE = 10_000
SCORE_SCHEMA = (
    "k int, n_songs bigint, cost double, silhouette double, davies_bouldin double"
)


class ClusteringScore(NamedTuple):
    """Clustering metrics for one ``k``. Higher silhouette and lower Davies-Bouldin are better."""

    k: int
    n_songs: int
    cost: float
    silhouette: float | None
    davies_bouldin: float | None


def sweep_k(
    points: PointBlocks,
    k_values: Sequence[int],
    settings: KMeansSettings,
    sample_size: int = METRIC_SAMPLE_SIZE,
) -> Iterator[list[ClusteringScore]]:
    """Fit each k and score it on an independent sample, yielding scores as they become available.

    All samples are drawn in one pass. Completed fits are scored while the others are still running.
    """
    samples = draw_independent_samples(
        points.rows, sample_size, k_values, points.count, settings.seed
    )
    samples = materialize(samples)
    for completed in prefetch_batches(points.spark, points.sweep(k_values, settings)):
        models = {k: model for batch in completed for k, model in batch.items()}
        yield _score_fits(samples.filter(F.col("draw").isin(list(models))), models)


def _score_fits(
    samples: DataFrame, models: Mapping[int, Clustering]
) -> list[ClusteringScore]:
    @F.arrow_udf("int")
    def assign_labels(k_values: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        labels = np.empty(len(k_values), np.int32)
        for k, indices in group_indices_by_value(k_values.to_numpy()).items():
            labels[indices] = lloyd.relative_distances(
                matrix[indices], models[k].anchors
            ).argmin(axis=0)
        return pa.array(labels)

    scored = compute_sample_silhouette(
        samples.withColumn("label", assign_labels("draw", "vector")), "label", "draw"
    )
    n_dims = next(iter(models.values())).centres.shape[1]
    silhouettes, cluster_stats = run_concurrently(
        samples.sparkSession,
        lambda: dict(scored.groupBy("draw").agg(F.avg("width")).collect()),
        lambda: compute_cluster_stats_by_group(scored, "draw", "label", n_dims),
    )
    davies_bouldin = {
        k: davies_bouldin_index(find_worst_overlaps(cluster_stats[k])) for k in models
    }
    return [
        ClusteringScore(
            k, int(model.sizes.sum()), model.cost, silhouettes[k], davies_bouldin[k]
        )
        for k, model in models.items()
    ]


def best_k(scores: Iterable[ClusteringScore]) -> int:
    """Return the k with the highest silhouette score, breaking ties by the smallest k."""
    return min(
        scores, key=lambda s: (s.silhouette is None, -(s.silhouette or 0), s.k)
    ).k
