"""Single-pass least-squares regression with leave-one-out predictions.

Each task reduces its rows to column means and a small triangular QR factor. These merge exactly and
are solved without forming the normal equations, which avoids precision loss from feature scale or
collinearity.

Leave-one-out prediction needs no refit: a row's residual is scaled by 1 / (1 - leverage). Only
high-leverage rows, where that formula is unstable or undefined, need an explicit refit. Leverages
sum to the number of weights, so there are at most twice that many such rows.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.functions.vectors import feature_vector
from soundshelf.kernels.arrays import squared_norms, to_matrix
from soundshelf.runtime import collect_bounded, materialize

# Each scan task sends a few kilobytes to the driver.
MAX_TASKS = 20_000
HIGH_LEVERAGE = 0.5
# Tolerances in standardized units: the singular value below which features count as collinear, and
# the maximum distance of a row from the span of the other rows.
_COLLINEAR, _OFF_SPAN = 1e-10, 1e-7


class Scatter(NamedTuple):
    """Mergeable summary statistics of a matrix.

    ``rows`` is the row count, and ``factor`` is R from the QR decomposition of the centred matrix.
    """

    rows: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Scatter":
        mean = matrix.sum(axis=0) / max(len(matrix), 1)
        bounds = matrix.min(axis=0, initial=np.inf), matrix.max(axis=0, initial=-np.inf)
        return cls(len(matrix), mean, *bounds, np.linalg.qr(matrix - mean, "r"))

    @classmethod
    def scan(cls, df: DataFrame, columns: Sequence[str]) -> "Scatter":
        """Compute the statistics over all rows of ``df``. Values in ``columns`` must be finite."""
        empty_matrix = np.empty((0, len(columns)))

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_stats = (Scatter.of(to_matrix(batch["values"])) for batch in batches)
            n_rows, *stats = reduce(
                Scatter.merge, batch_stats, Scatter.of(empty_matrix)
            )
            yield pa.record_batch(
                {"rows": [n_rows], "figures": [np.vstack(stats).tobytes()]}
            )

        values = df.select(feature_vector(columns).alias("values")).coalesce(MAX_TASKS)
        total = cls.of(empty_matrix)
        for n_rows, packed in values.mapInArrow(
            summarize_partition, "rows long, figures binary"
        ).collect():
            stats = np.frombuffer(packed).reshape(-1, len(columns))
            total = total.merge(cls(n_rows, *stats[:3], stats[3:]))
        return total

    def merge(self, other: "Scatter") -> "Scatter":
        """Return the combined statistics of both sets of rows."""
        if not (self.rows and other.rows):
            return self if self.rows else other
        n_rows = self.rows + other.rows
        mean_diff = other.mean - self.mean
        correction = mean_diff * np.sqrt(self.rows * other.rows / n_rows)
        factor = np.linalg.qr(np.vstack([self.factor, other.factor, correction]), "r")
        bounds = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return Scatter(
            n_rows, self.mean + mean_diff * (other.rows / n_rows), *bounds, factor
        )


class LinearFit:
    """Least-squares fit, with an intercept, of a :class:`Scatter`'s last column on the others.

    If the solution is not unique, ``weights`` is the minimum-norm solution in standardized units.
    A constant feature therefore has weight 0.
    """

    def __init__(self, scatter: Scatter):
        self.scatter = scatter
        self._varies = (scatter.low < scatter.high)[:-1]
        features = scatter.factor[:, :-1][:, self._varies]
        self._lengths = np.linalg.norm(features, axis=0)
        u, sigma, vt = np.linalg.svd(features / self._lengths, full_matrices=False)
        rank_mask = (sigma > _COLLINEAR) & (np.arange(len(sigma)) < scatter.rows - 1)
        self._axes = vt[rank_mask]
        self._spreads = sigma[rank_mask]
        standardized = (
            scatter.factor[:, -1] @ u[:, rank_mask] / self._spreads @ self._axes
        )
        self.weights = np.zeros(len(self._varies))
        self.weights[self._varies] = standardized / self._lengths
        self.intercept = float(scatter.mean[-1] - scatter.mean[:-1] @ self.weights)

    def predict(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's prediction (NaN if not uniquely determined) and its leverage."""
        n_rows, mean, low, *_ = self.scatter
        centred = points - mean[:-1]
        standardized = centred[:, self._varies] / self._lengths
        projected = standardized @ self._axes.T
        scale = squared_norms(standardized) + 1 / max(n_rows, 1)
        is_estimable = (
            squared_norms(standardized - projected @ self._axes) <= _OFF_SPAN**2 * scale
        )
        is_estimable &= (n_rows > 0) & (self._varies | (points == low[:-1])).all(axis=1)
        leverage = 1 / max(n_rows, 1) + squared_norms(projected / self._spreads)
        return (
            np.where(is_estimable, mean[-1] + centred @ self.weights, np.nan),
            leverage,
        )

    def apply(self, vector: Column) -> Column:
        """Apply :meth:`predict`, returning a struct of ``value`` (NaN as null) and ``leverage``."""

        @F.arrow_udf("struct<value: double, leverage: double>")
        def predict(vectors: pa.Array) -> pa.Array:
            fields = [
                pa.array(f, from_pandas=True) for f in self.predict(to_matrix(vectors))
            ]
            return pa.StructArray.from_arrays(fields, ["value", "leverage"])

        return predict(vector)


def predict_leave_one_out(
    df: DataFrame, features: Sequence[str], target: str
) -> tuple[DataFrame, LinearFit]:
    """Fit on rows with a non-null ``target`` and compute a leave-one-out prediction for every row.

    ``df`` needs a unique ``id`` and finite ``features``, and is read more than once.

    Returns:
        A DataFrame of ``id``, ``target`` and ``predicted`` (null if the other rows do not uniquely
        determine it), and the fit on all labelled rows.
    """
    columns = [*features, target]
    has_target = F.col(target).isNotNull()
    fit = LinearFit(Scatter.scan(df.where(has_target), columns))
    fit_result = fit.apply(feature_vector(features)).alias("_fit")
    fitted = materialize(df.select("id", *columns, fit_result))
    y = F.col(target)
    y_hat = F.col("_fit.value")
    leverage = F.col("_fit.leverage")
    is_high_leverage = has_target & (leverage > HIGH_LEVERAGE)
    predicted = F.when(~has_target, y_hat).when(
        ~is_high_leverage, y - (y - y_hat) / (1 - leverage)
    )

    high_leverage_df = fitted.where(is_high_leverage).select(
        "id", feature_vector(columns)
    )
    if refit_rows := collect_bounded(
        high_leverage_df, 2 * len(columns), "rows of high leverage"
    ):
        base_stats = Scatter.scan(fitted.where(has_target & ~is_high_leverage), columns)
        points = np.array([point for _, point in refit_rows])
        for i, (id_, _) in enumerate(refit_rows):
            loo_fit = LinearFit(
                base_stats.merge(Scatter.of(np.delete(points, i, axis=0)))
            )
            loo_pred = float(loo_fit.predict(points[[i], :-1])[0][0])
            predicted = predicted.when(
                F.col("id") == id_, None if np.isnan(loo_pred) else loo_pred
            )
    return fitted.select("id", target, predicted.alias("predicted")), fit
