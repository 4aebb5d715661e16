"""Single-pass Pearson correlations for many column pairs, using pairwise-complete rows."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soundshelf.functions.vectors import feature_vector
from soundshelf.kernels.arrays import coalesce_batches, to_matrix
from soundshelf.operators.ordering import top_n
from soundshelf.runtime import merge_bucket_count, merge_bucket_id, create_small_df

_ROWS_PER_BATCH = 100_000
_MOMENTS_SCHEMA = (
    "var1 string, var2 string, n bigint, products double, "
    "mean1 double, squares1 double, low1 double, high1 double, "
    "mean2 double, squares2 double, low2 double, high2 double"
)


def correlate(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``var1``, ``var2``, ``n_rows`` and ``correlation`` for each group and column pair.

    ``n_rows`` counts the rows where both values are finite. The correlation is null if either
    column is constant over those rows.

    A few matrix products compute the moments of all pairs for each chunk of rows, and only those
    partial moments are shuffled. For large tables they are first merged in buckets, so no single
    task receives all the partials for a pair.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    pair_indices = np.array(
        [[columns.index(name) for name in pair] for pair in pairs]
    ).T
    labels = dict(zip(("var1", "var2"), map(list, zip(*pairs))))

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _ROWS_PER_BATCH):
            values = to_matrix(chunk["_values"])
            for key, rows in _iter_group_indices(chunk, by):
                group = {name: pa.repeat(key[name], len(pairs)) for name in by}
                yield pa.record_batch(
                    group | labels | _compute_moments(values[rows], *pair_indices)
                )

    vectors = df.select(*by, feature_vector(columns).alias("_values"))
    schema = StructType(
        [*vectors.drop("_values").schema, *StructType.fromDDL(_MOMENTS_SCHEMA)]
    )
    partials = vectors.mapInArrow(compute_partials, schema)
    keys = [*by, "var1", "var2"]
    if merge_bucket_count(df) > 1:
        partials = _merge_moments(
            partials.select("*", merge_bucket_id(df)), [*keys, "_lane"]
        ).drop("_lane")
    if not by:
        # Add zero-count rows so that every pair appears even when the input is empty.
        pairs_df = create_small_df(df.sparkSession, pairs, "var1 string, var2 string")
        partials = partials.unionByName(
            pairs_df.withColumn("n", F.lit(0)), allowMissingColumns=True
        )

    return _merge_moments(partials, keys).select(
        *keys, F.col("n").alias("n_rows"), _pearson()
    )


def _iter_group_indices(chunk: pa.Table, by: Sequence[str]) -> Iterator[tuple]:
    """Iterate over each group's key and row indices."""
    if not by:
        return iter([({}, slice(None))])
    indexed = chunk.select(by).append_column("_row", pa.array(np.arange(len(chunk))))
    groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    return (
        (key, key["_row_list"].values.to_numpy()) for key in groups.to_struct_array()
    )


def _compute_moments(
    values: np.ndarray, idx1: np.ndarray, idx2: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the central moments of each column pair over rows where both values are finite."""
    is_finite = np.isfinite(values)
    mask = is_finite.astype(float)
    means = np.sum(values, axis=0, where=is_finite) / np.maximum(mask.sum(axis=0), 1)
    centred = np.where(is_finite, values - means, 0)
    counts = mask.T @ mask
    sums = centred.T @ mask
    squares = np.square(centred).T @ mask
    offsets = sums / np.maximum(counts, 1)
    products = centred.T @ centred - sums * offsets.T

    # Complete rows apply to every pair, so only the few incomplete rows are scanned per column.
    is_complete = is_finite.all(axis=1)
    incomplete = values[~is_complete]
    valid = is_finite[~is_complete]

    def compute_extrema(op: np.ufunc, identity: float) -> np.ndarray:
        partials = [
            op.reduce(incomplete, initial=identity, where=valid & other[:, None])
            for other in valid.T
        ]
        return op(op.reduce(values[is_complete], initial=identity), partials).T

    stats = {
        "mean": means[:, None] + offsets,
        "squares": squares - sums * offsets,
        "low": compute_extrema(np.minimum, np.inf),
        "high": compute_extrema(np.maximum, -np.inf),
    }
    moments = {
        "n": counts[idx1, idx2].astype(np.int64),
        "products": products[idx1, idx2],
    }
    for side, indices in ((1, (idx1, idx2)), (2, (idx2, idx1))):
        moments |= {f"{name}{side}": matrix[indices] for name, matrix in stats.items()}
    return moments


def _merge_moments(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments into one row per ``keys``, recentred on the combined means."""
    window, n = Window.partitionBy(*keys), F.col("n")
    aggs = {
        "n": "sum(n)",
        "products": "sum(products + n * (mean1 - all1) * (mean2 - all2))",
    }
    for side in (1, 2):
        total = F.sum(n * F.col(f"mean{side}")).over(window)
        partials = partials.withColumn(
            f"all{side}", F.try_divide(total, F.sum(n).over(window))
        )
        aggs |= {
            f"mean{side}": f"max(all{side})",
            f"squares{side}": f"sum(squares{side} + n * pow(mean{side} - all{side}, 2))",
            f"low{side}": f"min(low{side})",
            f"high{side}": f"max(high{side})",
        }
    return partials.groupBy(*keys).agg(
        *(F.expr(sql).alias(name) for name, sql in aggs.items())
    )


def _pearson() -> Column:
    # Compare min and max, since rounding error can give a constant column a nonzero variance.
    non_constant = F.expr("low1 < high1 AND low2 < high2")
    corr = F.expr("try_divide(products, sqrt(squares1 * squares2))")
    clamped = F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
    return F.when(non_constant, clamped).alias("correlation")


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format by computing and mirroring one triangle."""
    triangle = correlate(df, list(combinations_with_replacement(columns, 2)))
    mirrored = F.struct(F.col("var2").alias("var1"), F.col("var1").alias("var2"))
    symmetric_pairs = F.array_distinct(F.array(F.struct("var1", "var2"), mirrored))
    return triangle.select(F.inline(symmetric_pairs), "n_rows", "correlation")


def top_correlated_features(correlations: DataFrame, target: str, n: int) -> DataFrame:
    """Return the top ``n`` features by absolute correlation with ``target``, keeping the sign."""
    target_pairs = correlations.filter(
        (F.col("var2") == target) & (F.col("var1") != target)
    )
    features = target_pairs.select(F.col("var1").alias("feature"), "correlation")
    abs_correlation = F.round(F.abs("correlation"), 12)
    return top_n(features, [abs_correlation.desc_nulls_last(), "feature"], n)
