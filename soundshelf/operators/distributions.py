"""Exact quantiles, outlier fences and box plot statistics.

Spark's ``percentile`` buffers all of a group's distinct values in one task's memory. This module
instead reduces the data to value counts, which are partially aggregated on the map side and shuffle
evenly regardless of skew, then derives quantiles from their distributed running totals. All other
statistics that depend only on a column's distribution reuse those counts without another scan. If
only quantiles or box plots are needed, :mod:`.selection` shuffles far less data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.functions.numeric import finite
from soundshelf.operators.joins import join_figures
from soundshelf.operators.ordering import SLICE_ROWS, with_running_totals

QUANTILES = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}
# Fences lie this many interquartile ranges outside the quartiles.
FENCE_IQR_MULTIPLIER = 1.5
# A value must exceed a fence by more than this, so rounding error cannot make it an outlier.
FENCE_TOLERANCE = 1e-9


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``feature`` and ``value`` (null if not finite)."""
    values = df.select(*keep, *(finite(name).alias(name) for name in columns))
    return values.unpivot(list(keep), list(columns), "feature", "value")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each finite ``value`` per ``feature`` and ``by`` group."""
    values = df.select(
        *by, F.posexplode(F.array(*map(finite, columns))).alias("_place", "value")
    )
    counts = (
        values.filter(F.col("value").isNotNull())
        .groupBy(*by, "_place", "value")
        .count()
    )
    feature = F.get(F.lit(list(columns)), "_place")
    return counts.select(
        *by, feature.alias("feature"), "value", F.col("count").alias("n")
    )


def cumulate(
    counts: DataFrame, by: Sequence[str], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add the group ``total`` and the running count of smaller values (``before``) to ``counts``.

    The counts are materialized, so the result is cheap to reuse.
    """
    return with_running_totals(counts, by, ["value"], F.col("n"), slice_rows)


def describe(cumulative_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, min, max, ``mean``, ``QUANTILES``, ``iqr`` and fences per group."""
    stats_df = cumulative_counts.groupBy(*by).agg(
        F.sum("n").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.expr("sum(value * n) / sum(n)").alias("mean"),
        *(quantile(probability).alias(name) for name, probability in QUANTILES.items()),
    )
    return with_fences(stats_df)


def quantile(share: float) -> Column:
    """Return an aggregate that linearly interpolates at zero-based rank ``(total - 1) * share``."""
    lower, upper = quantile_bounds(share)
    return lower + F.expr(f"max((total - 1) * {share!r}D % 1)") * (upper - lower)


def quantile_bounds(share: float) -> list[Column]:
    """Return aggregates over cumulative counts for the two values bracketing a :func:`quantile`."""
    conditions = (
        f"before <= {func}((total - 1) * {share!r}D)" for func in ("floor", "ceil")
    )
    return [
        F.expr(f"max(value) FILTER (WHERE {condition})") for condition in conditions
    ]


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add ``iqr``, ``lower_fence`` and ``upper_fence`` to rows with ``q1`` and ``q3``."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns(
        {
            "iqr": iqr,
            "lower_fence": F.col("q1") - FENCE_IQR_MULTIPLIER * iqr,
            "upper_fence": F.col("q3") + FENCE_IQR_MULTIPLIER * iqr,
        }
    )


def outlier_flags(
    value: Column, lower_fence: Column | float, upper_fence: Column | float
) -> tuple[Column, Column]:
    """Return two boolean columns that flag ``value`` as a low or a high outlier, respectively."""
    return value < lower_fence - FENCE_TOLERANCE, value > upper_fence + FENCE_TOLERANCE


def compute_box_plot_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the :func:`describe` statistics, whiskers and outlier counts from value counts.

    Whiskers are the most extreme values inside the fences. ``n_outliers`` is ``n_low + n_high``.
    """
    cumulative_counts = cumulate(counts, by)
    return with_whiskers(describe(cumulative_counts, by), cumulative_counts, by)


def with_whiskers(
    stats_df: DataFrame, counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add whiskers and outlier counts to ``stats_df``.

    Each ``value`` in ``counts`` is compared with its group's fences and weighted by ``n``.
    """
    value, n = F.col("value"), F.col("n")
    is_low, is_high = outlier_flags(value, F.col("lower_fence"), F.col("upper_fence"))
    inlier = F.when(~is_low & ~is_high, value)
    return (
        join_figures(counts.select(*by, "value", "n"), stats_df, by, spread_by="value")
        .groupBy(*by)
        .agg(
            *(F.first(name).alias(name) for name in stats_df.columns if name not in by),
            F.min(inlier).alias("lower_whisker"),
            F.max(inlier).alias("upper_whisker"),
            F.sum(n * is_low.cast("int")).alias("n_low"),
            F.sum(n * is_high.cast("int")).alias("n_high"),
        )
        .withColumn("n_outliers", F.col("n_low") + F.col("n_high"))
    )


def approx_describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate the :func:`describe` statistics in a single pass using fixed-size sketches.

    Each quantile is an actual data value whose rank is off by at most ``rank_error`` times the
    group size.
    """
    values = unpivot_features(df, columns, by).filter(F.col("value").isNotNull())
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), round(2 / rank_error)
    )
    stats_df = values.groupBy(*by, "feature").agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
    return with_fences(stats_df)
