"""Principal component analysis (PCA) of standardized features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions.numeric import quoted
from soundshelf.functions.vectors import feature_vector
from soundshelf.runtime import create_small_df
from soundshelf.schema import require_columns

VARIANCE_TO_KEEP = 0.95

_MODEL_SCHEMA = (
    "component int, feature string, loading double, feature_mean double, feature_sd double, "
    "feature_number int, variance double"
)


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """A fitted PCA model with standardization. ``loadings`` has one unit-length row per component.

    Components are sorted by descending variance, and each one's largest loading is positive, so
    refitting on the same data gives the same scores.
    """

    features: Sequence[str]
    means: np.ndarray
    sds: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "PrincipalComponents":
        """Fit on rows without missing values, computing means and covariances in one aggregation.

        Raises:
            ValueError: If any features are missing or constant. The message lists them.
        """
        require_columns(df, features)
        covariance_sql = ", ".join(
            f"covar_samp(_value, {quoted(name)})" for name in features
        )
        rows = (
            df.select(
                *features,
                F.posexplode(feature_vector(features)).alias("_place", "_value"),
            )
            .groupBy("_place")
            .agg(
                F.avg("_value").alias("mean"),
                F.expr(f"array({covariance_sql})").alias("covariances"),
                (F.min("_value") < F.max("_value")).alias("varies"),
            )
            .filter("varies")
            .collect()
        )
        feature_stats = {features[row["_place"]]: row for row in rows}
        constant_features = [name for name in features if name not in feature_stats]
        if constant_features:
            raise ValueError(
                f"constant features cannot be standardized: {', '.join(constant_features)}"
            )

        covariance = np.array([feature_stats[name].covariances for name in features])
        sds = np.sqrt(np.diag(covariance))
        variances, eigenvectors = np.linalg.eigh(covariance / np.outer(sds, sds))
        loadings = eigenvectors.T[::-1]
        magnitudes = np.abs(loadings)
        largest_idx = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-12
        ).argmax(axis=1)
        signs = np.sign(loadings[np.arange(len(features)), largest_idx])
        means = np.array([feature_stats[name].mean for name in features])
        return cls(
            tuple(features),
            means,
            sds,
            variances[::-1].clip(0),
            loadings * signs[:, None],
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "PrincipalComponents":
        """Restore a model from its saved :meth:`table`."""
        rows = table.orderBy("component", "feature_number").collect()
        pc1_rows = [row for row in rows if row.component == 1]
        return cls(
            features=tuple(row.feature for row in pc1_rows),
            means=np.array([row.feature_mean for row in pc1_rows]),
            sds=np.array([row.feature_sd for row in pc1_rows]),
            variances=np.array([row.variance for row in rows[:: len(pc1_rows)]]),
            loadings=np.array([row.loading for row in rows]).reshape(-1, len(pc1_rows)),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Export the model for inspection or storage, with one row per component and feature."""
        rows = [
            (
                i + 1,
                name,
                self.loadings[i, j],
                self.means[j],
                self.sds[j],
                j + 1,
                variance,
            )
            for i, variance in enumerate(self.variances)
            for j, name in enumerate(self.features)
        ]
        return create_small_df(spark, rows, _MODEL_SCHEMA)

    def variance_table(
        self, spark: SparkSession, threshold: float = VARIANCE_TO_KEEP
    ) -> DataFrame:
        """Return each component's explained variance, its ratio, the cumulative ratio and ``retained``."""
        components = np.arange(1, len(self.variances) + 1)
        ratios = self.variances / self.variances.sum()
        return create_small_df(
            spark,
            zip(
                components,
                self.variances,
                ratios,
                ratios.cumsum(),
                components <= self.n_kept(threshold),
            ),
            "component int, variance double, share double, cumulative double, retained boolean",
        )

    def n_kept(self, threshold: float = VARIANCE_TO_KEEP) -> int:
        """Return the number of components needed to reach an explained variance ratio of ``threshold``."""
        cumulative = (self.variances / self.variances.sum()).cumsum()
        return min(len(cumulative), int(np.searchsorted(cumulative, threshold)) + 1)

    def scores(self, n_components: int | None = None) -> Column:
        """Project complete rows onto the leading components (default: those retained), without whitening."""
        weights = (self.loadings / self.sds)[: n_components or self.n_kept()].tolist()
        # Avoiding null checks keeps the generated method small enough for the JVM to compile.
        centred = [
            f"(coalesce(double({quoted(name)}), double('NaN')) - {mean!r}D)"
            for name, mean in zip(self.features, self.means.tolist())
        ]
        score_exprs = (
            " + ".join(f"{x} * {w!r}D" for x, w in zip(centred, row)) for row in weights
        )
        return F.expr(f"array({', '.join(score_exprs)})")

    def map_position(self) -> dict[str, Column]:
        """Return ``pca_x`` and ``pca_y``, the projection onto the first two components."""
        projection = self.scores(2)
        return {"pca_x": projection[0], "pca_y": projection[1]}
