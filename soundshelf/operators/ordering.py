"""Ranking and running totals that avoid moving a large table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundshelf.operators.joins import join_figures
from soundshelf.runtime import materialize, materialize_with_count, task_count

SLICE_ROWS = 1_000_000
_SLICE, _PART = "_slice", "_part"


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order`` with a 1-based ``rank``. Ties beyond ``n`` are dropped."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order`` with a 1-based ``rank``.

    Spark keeps only ``n`` rows per group on the map side, so this is safe for skewed groups.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``before``, the 0-based row number within the group, and ``total``, the group's row count.

    Rows are sorted with one range shuffle. Each partition numbers its rows locally, offset by the
    group's row count in preceding partitions. ``order`` must be unique within a group.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    partitioned = _materialize_slices(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), by
    )
    partition_stats = partitioned.groupBy(_PART).agg(
        F.count("*").alias("_weight"), F.min("_place").alias("_start")
    )
    row_number = F.col("_offset") + F.col("_place") - F.col("_start")
    offset_df = _with_offsets(partitioned, partition_stats, by, order)
    return offset_df.select(*df.columns, row_number.alias("before"), "total")


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weight: Column,
    rows_per_partition: int = SLICE_ROWS,
) -> DataFrame:
    """Like :func:`with_row_numbers`, but sum ``weight`` instead of counting rows.

    Rows are counted first, and range-partitioned only if there are no grouping columns or a group
    could exceed ``rows_per_partition``.
    """
    materialized, n_rows = materialize_with_count(df)
    if by and n_rows <= rows_per_partition:
        return materialized.withColumns(_window_sums(by, order, weight))

    n_partitions = task_count(df.sparkSession, n_rows, rows_per_partition)
    partitioned = _materialize_slices(
        materialized.repartitionByRange(n_partitions, *by, *order), by
    )
    partition_stats = partitioned.groupBy(_PART).agg(F.sum(weight).alias("_weight"))
    preceding_sum = F.col("_offset") + _window_sums([_PART], order, weight)["before"]
    offset_df = _with_offsets(partitioned, partition_stats, by, order)
    return offset_df.select(*df.columns, preceding_sum.alias("before"), "total")


def _materialize_slices(partitioned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Tag rows with their partition id and group, materializing because range bounds are sampled."""
    tagged = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
    return tagged.withColumn(_PART, F.struct(_SLICE, *by))


def _with_offsets(
    partitioned: DataFrame,
    partition_stats: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the group's weight in preceding partitions (``_offset``) and overall (``total``)."""
    group_sums = _window_sums(by, [_SLICE], F.col("_weight"))
    offsets = partition_stats.select("*", f"{_PART}.*").select(
        *partition_stats.columns,
        group_sums["before"].alias("_offset"),
        group_sums["total"].alias("total"),
    )
    return join_figures(partitioned, offsets, _PART, spread_by=order[-1])


def _window_sums(
    by: Sequence[str], order: Sequence[str], weight: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "before": F.sum(weight).over(running_frame) - weight,
        "total": F.sum(weight).over(full_frame),
    }
