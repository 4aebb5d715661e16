"""Gaussian kernel density estimation (KDE) from value counts."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from soundshelf.operators.distributions import cumulate, describe
from soundshelf.runtime import collect_bounded, create_small_df, task_count

GRID_POINTS = 512
MAX_CURVES = 10_000
# Beyond this many bandwidths the kernel is below 1e-31 of its peak.
_KERNEL_CUTOFF = 12
_BINS_PER_BANDWIDTH = 16
_NEGLIGIBLE_DENSITY = 1e-12
_VALUES_PER_TASK = 500_000


class _CurveSpec(NamedTuple):
    n_values: int
    bandwidth: float
    start: float
    width: float


def estimate_density_curves(
    counts: DataFrame,
    by: str,
    span: tuple[float, float] | None = None,
    binned: bool = False,
    points: int = GRID_POINTS,
) -> DataFrame:
    """Estimate one density curve for each value of the string column ``by``.

    Each distinct value contributes only to the grid points within the kernel cutoff.

    Args:
        counts: Value counts with the columns ``by``, ``value`` and ``n``.
        span: Lower and upper bounds of the grid. Defaults to each group's own min and max, in which
            case groups with fewer than two distinct values are skipped.
        binned: First aggregate values into bins 1/16 of a bandwidth wide, using each bin's mean.
            The error stays well below 1%, and the cost of evaluating kernels no longer grows with
            the number of distinct values.

    Returns:
        A DataFrame with ``by``, ``point``, ``x``, ``bandwidth`` and ``density``.
    """
    spark = counts.sparkSession
    cumulative_counts = cumulate(counts, [by])
    curves, n_distinct = _plan_curves(cumulative_counts, by, span)
    schema = (
        f"{by} string, n_values bigint, bandwidth double, start double, width double"
    )
    grids = create_small_df(
        spark, [(name, *curve) for name, curve in curves.items()], schema
    )

    value = F.col("value")
    n = F.col("n")
    h = F.col("bandwidth")
    values = cumulative_counts.select(by, "value", "n")
    if binned:
        values = values.join(F.broadcast(grids), by)
        bins = values.groupBy(
            by, F.rint((value - F.col("start")) / h * _BINS_PER_BANDWIDTH)
        )
        values = bins.agg(
            (F.sum(value * n) / F.sum(n)).alias("value"), F.sum(n).alias("n")
        )
    else:
        values = values.repartition(
            task_count(spark, n_distinct, _VALUES_PER_TASK), "value"
        )

    last_idx = points - 1
    x = F.col("start") + F.col("width") * F.col("point") / last_idx
    support = [
        F.least(
            F.greatest((edge - F.col("start")) / F.col("width"), F.lit(0.0)), F.lit(1.0)
        )
        * last_idx
        for edge in (value - _KERNEL_CUTOFF * h, value + _KERNEL_CUTOFF * h)
    ]
    z = (x - value) / h
    kernel_sums = (
        values.select(by, "value", "n")
        .join(F.broadcast(grids), by)
        .withColumn(
            "point", F.explode(F.sequence(F.floor(support[0]), F.ceil(support[1])))
        )
        .groupBy(by, "point")
        .agg(F.sum(n * F.exp(z * z / -2)).alias("mass"))
    )
    density = F.col("mass") / (F.col("n_values") * h * math.sqrt(2 * math.pi))
    return (
        grids.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(last_idx))))
        .join(kernel_sums, [by, "point"], "left")
        .select(
            by,
            "point",
            x.alias("x"),
            "bandwidth",
            F.when(density >= _NEGLIGIBLE_DENSITY, density)
            .otherwise(0.0)
            .alias("density"),
        )
    )


def _plan_curves(
    cumulative_counts: DataFrame, by: str, span: tuple[float, float] | None
) -> tuple[dict[str, _CurveSpec], int]:
    """Return each curve's bandwidth and grid, and the distinct value count summed over groups."""
    groups = collect_bounded(
        describe(cumulative_counts, [by]), MAX_CURVES, "density curves"
    )
    means = create_small_df(
        cumulative_counts.sparkSession,
        [(g[by], g["mean"]) for g in groups],
        f"{by} string, mean double",
    )
    stddev_rows = (
        cumulative_counts.join(F.broadcast(means), by)
        .groupBy(by)
        .agg(
            F.expr("sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1))"),
            F.count("*"),
        )
        .collect()
    )
    stddevs = {
        name: stddev if n_distinct > 1 else 0.0
        for name, stddev, n_distinct in stddev_rows
    }
    curves = {}
    for group in groups:
        start, end = span or (group["min_value"], group["max_value"])
        if start < end:
            bandwidth = _silverman_bandwidth(group, stddevs[group[by]])
            curves[group[by]] = _CurveSpec(
                group["n_values"], bandwidth, start, end - start
            )
    return curves, sum(n_distinct for _, _, n_distinct in stddev_rows)


def _silverman_bandwidth(stats: Row, stddev: float) -> float:
    """Compute Silverman's bandwidth, with fallbacks that keep it positive for degenerate groups."""
    scale = min(stddev, stats["iqr"] / 1.34) or stddev or abs(stats["min_value"]) or 1.0
    return 0.9 * scale * stats["n_values"] ** -0.2
