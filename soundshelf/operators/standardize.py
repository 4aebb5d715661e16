"""Z-score standardization: scale each feature to zero mean and unit standard deviation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions.numeric import finite, quoted
from soundshelf.operators.distributions import unpivot_features
from soundshelf.runtime import create_small_df
from soundshelf.schema import require_columns


@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler for ``features``.

    ``moments`` holds the mean and sample standard deviation of each non-constant feature.
    """

    features: Sequence[str]
    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Standardizer":
        """Compute each feature's statistics over its own finite values, in a single pass."""
        require_columns(df, features)
        stats_df = (
            unpivot_features(df, features)
            .groupBy("feature")
            .agg(
                F.avg("value").alias("feature_mean"),
                F.stddev_samp("value").alias("feature_sd"),
                (F.min("value") < F.max("value")).alias("varies"),
            )
            .filter("varies")
        )
        return cls.from_table(stats_df, features)

    @classmethod
    def from_table(cls, stats_df: DataFrame, features: Sequence[str]) -> "Standardizer":
        """Restore the statistics of ``features`` from a saved :meth:`table`."""
        rows = stats_df.select("feature", "feature_mean", "feature_sd").collect()
        return cls(tuple(features), {feature: (mean, sd) for feature, mean, sd in rows})

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame for saving, one row per non-constant feature."""
        rows = [(feature, *moments) for feature, moments in self.moments.items()]
        return create_small_df(
            spark, rows, "feature string, feature_mean double, feature_sd double"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the features with z-scores. Missing values and constant features become null."""
        z_scores = {name: F.lit(None).cast("double") for name in self.features}
        z_scores |= {
            name: (finite(name) - mean) / sd
            for name, (mean, sd) in self.moments.items()
        }
        return df.withColumns(z_scores)

    def vector(self, features: Sequence[str] | None = None) -> Column:
        """Return an array column of z-scores for ``features`` (default: all).

        Expects rows with no missing values. Constant features map to 0.
        """
        exprs = {
            name: f"({quoted(name)} - {mean!r}D) / {sd!r}D"
            for name, (mean, sd) in self.moments.items()
        }
        return F.expr(
            f"array({', '.join(exprs.get(n, '0D') for n in features or self.features)})"
        )
