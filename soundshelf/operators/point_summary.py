"""Summarize a dataset of any size as a few hundred weighted points.

Summaries are mergeable, and clustering a summary closely approximates clustering the full dataset
(Guha et al., "Clustering data streams", 2003). Unlike updating centres incrementally with each new
batch, the result is not dominated by the data that arrives first.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from soundshelf.kernels import lloyd
from soundshelf.kernels.arrays import squared_norms, to_matrix
from soundshelf.operators.kmeans import KMeansSettings
from soundshelf.runtime import materialize_with_count

SUMMARY_SIZE = 256
SUMMARY_SCHEMA = "vector array<double>, weight double"
_SUMMARIES_PER_TASK = 64
_ROUNDS = 3


class _Summary(NamedTuple):
    points: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Summary":
        return cls(to_matrix(table["vector"]), table["weight"].to_numpy())

    def draw(self, n_samples: int, rng: np.random.Generator) -> np.ndarray:
        """Sample points without replacement.

        Half the probability mass is proportional to weight, and half to weighted squared distance
        from the mean.
        """
        sq_distances = squared_norms(
            self.points - np.average(self.points, 0, self.weights)
        )
        importance = self.weights * (
            sq_distances + (np.average(sq_distances, weights=self.weights) or 1.0)
        )
        return rng.choice(
            self.points, n_samples, replace=False, p=importance / importance.sum()
        )

    def shrunk(self, max_size: int) -> "_Summary":
        """Merge duplicate points, then cluster with k-means if more than ``max_size`` remain."""
        points, inverse_idx = np.unique(self.points, axis=0, return_inverse=True)
        deduplicated = _Summary(points, np.bincount(inverse_idx, self.weights))
        if len(points) <= max_size:
            return deduplicated
        initial_centres = deduplicated.draw(max_size, np.random.default_rng(max_size))
        centres, weights = lloyd.run_local_kmeans(
            points, deduplicated.weights, initial_centres, _ROUNDS
        )
        return _Summary(centres[weights > 0], weights[weights > 0])


def summarize_points(
    weighted_points: DataFrame, max_size: int = SUMMARY_SIZE
) -> DataFrame:
    """Reduce ``vector`` and ``weight`` rows to at most ``max_size``, preserving the total weight.

    Each partition is summarized independently, and the summaries are merged by tree reduction.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary_batches = []
        for batch in batches:
            points, weights = _Summary.of(
                pa.Table.from_batches([*summary_batches, batch])
            ).shrunk(max_size)
            summary_batches = [
                pa.record_batch([points.tolist(), weights], schema=batch.schema)
            ]
        yield from summary_batches

    summary_df = weighted_points.select("vector", "weight")
    while True:
        summary_df, n_rows = materialize_with_count(
            summary_df.mapInArrow(summarize_partition, SUMMARY_SCHEMA)
        )
        if n_rows <= max_size:
            return summary_df
        summary_df = summary_df.repartition(
            math.ceil(n_rows / max_size / _SUMMARIES_PER_TASK)
        )


def fit_summary_centres(
    summary_df: DataFrame, k: int, n_dims: int, settings: KMeansSettings
) -> np.ndarray:
    """Return the ``k`` centres of the lowest-cost fit. With fewer than ``k`` points, centres repeat."""
    table = summary_df.toArrow()
    if table.num_rows <= k:
        return np.resize(to_matrix(table["vector"], n_dims), (k, n_dims))
    points, weights = summary = _Summary.of(table)
    rng = np.random.default_rng(settings.seed)
    fits = [
        lloyd.run_local_kmeans(
            points, weights, summary.draw(k, rng), settings.max_rounds
        )[0]
        for _ in range(settings.starts)
    ]
    return min(
        fits,
        key=lambda centres: lloyd.relative_distances(points, centres).min(axis=0)
        @ weights,
    )
