"""Exact quantiles of whole columns or by group, shuffling only about 1% of the values.

The first pass sketches each column to find a narrow *bracket* (lower and upper bound) around every
requested quantile. The second pass counts each distinct value inside the brackets and collapses
each gap between them into a single bucket. Quantiles are then derived from the running totals of
these counts. The sketch is only an optimization: if a quantile falls in a gap, its column is
recounted in full.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from soundshelf.functions.numeric import finite, quoted
from soundshelf.operators.distributions import (
    QUANTILES,
    cumulate,
    quantile,
    quantile_bounds,
    with_fences,
    with_whiskers,
)
from soundshelf.operators.joins import join_figures
from soundshelf.runtime import (
    materialize,
    materialize_with_count,
    merge_bucket_id,
    create_small_df,
)

RANK_ERROR = 0.0005
_MOMENTS = ("n_values", "min_value", "max_value", "mean")

# Lower and upper bounds on the values that each of the ``QUANTILES`` can depend on.
Brackets = Sequence[tuple[float, float]]
_EVERYTHING = [(-math.inf, math.inf)] * len(QUANTILES)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact ``distributions.describe`` statistics per ``feature`` with finite values."""
    sketches = _sketches(df, columns) if columns else {}
    # Interpolation needs a bracket margin of at least a few rows.
    brackets = {
        name: (
            list(zip(row.lows, row.highs))
            if row.n_values * RANK_ERROR > 2
            else _EVERYTHING
        )
        for name, row in sketches.items()
    }
    quantiles = _quantiles_from_brackets(df, brackets)
    quantiles |= _quantiles_from_brackets(
        df, dict.fromkeys(sketches.keys() - quantiles.keys(), _EVERYTHING)
    )
    rows = [
        (name, *(row[m] for m in _MOMENTS), *quantiles[name])
        for name, row in sketches.items()
    ]
    stats_ddl = ", ".join(f"{name} double" for name in (*_MOMENTS[1:], *QUANTILES))
    schema = f"feature string, n_values long, {stats_ddl}"
    return with_fences(create_small_df(df.sparkSession, rows, schema))


def bracketed_counts(df: DataFrame, brackets: Mapping[str, Brackets]) -> DataFrame:
    """Count rows (``n``) by column index (``place``) and ``value``, with one bucket per gap."""

    def build_bound_sql(i: int, side: int, towards: float | None = None) -> str:
        bounds = (column_brackets[i][side] for column_brackets in brackets.values())
        bounds = (
            bounds if towards is None else (math.nextafter(x, towards) for x in bounds)
        )
        return "array(" + ", ".join(f"double('{x!r}')" for x in bounds) + ")[place]"

    # Represent each gap by the float just below the next bracket, or just above the last one.
    cases = "".join(
        f" WHEN value < {build_bound_sql(i, 0)} THEN {build_bound_sql(i, 0, -math.inf)}"
        f" WHEN value <= {build_bound_sql(i, 1)} THEN value"
        for i in range(len(QUANTILES))
    )
    bucket = F.expr(f"CASE {cases} ELSE {build_bound_sql(-1, 1, math.inf)} END").alias(
        "value"
    )
    return (
        _finite_values(df, brackets)
        .groupBy("place", bucket)
        .agg(F.count("*").alias("n"))
    )


def compute_group_box_plot_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact ``distributions.compute_box_plot_stats`` results per group and ``feature``.

    Non-finite values and rows with a null in the grouping columns ``by`` are excluded. ``df`` is
    computed once. Brackets are joined rather than collected, so there is no limit on the number or
    size of groups.
    """
    keys = [*by, "place"]
    rows = materialize(df.select(*map(quoted, [*by, *columns])).dropna(subset=by))
    values = _finite_values(rows, columns, by)
    sketches = materialize(_group_sketches(rows, columns, by, merge_bucket_id(df)))
    is_large = F.col("n_values") * RANK_ERROR > 2
    quantiles = _select_quantiles_by_group(values, sketches, keys, narrow=is_large)
    quantiles, n_missed = materialize_with_count(quantiles, F.col("missed").cast("int"))
    if n_missed:
        missed = sketches.join(quantiles.filter("missed"), keys, "left_semi")
        recomputed = _select_quantiles_by_group(
            values, missed, keys, narrow=F.lit(False)
        )
        quantiles = quantiles.filter("NOT missed").unionByName(recomputed)
    stats = with_fences(
        sketches.join(quantiles, keys).select(*keys, *_MOMENTS, *QUANTILES)
    )
    box_stats = with_whiskers(stats, values.withColumn("n", F.lit(1)), keys)
    feature = F.get(F.lit(list(columns)), "place").alias("feature")
    return box_stats.select(*by, feature, *box_stats.drop(*keys).columns)


def _finite_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    values = df.select(
        *by, F.posexplode(F.array(*map(finite, columns))).alias("place", "value")
    )
    return values.filter(F.col("value").isNotNull())


def _sketches(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect ``_MOMENTS`` and bracket ``lows`` and ``highs`` per column with finite values."""
    grouped = _finite_values(df, columns).groupBy("place", merge_bucket_id(df))
    merged = _merge_partial_sketches(
        grouped.agg(*_sketch_aggregates(F.col("value"))), ["place"]
    )
    return {columns[row.place]: row for row in sorted(merged.collect())}


def _group_sketches(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str], lane: Column
) -> DataFrame:
    """Like :func:`_sketches`, but return a DataFrame row per group and column index (``place``)."""
    # Spark falls back to sort-based aggregation once a task holds sketches for over 128 keys, so
    # keep the column index out of the grouping key.
    column_sketches = F.array(
        *(F.struct(*_sketch_aggregates(finite(name))) for name in columns)
    )
    partials = rows.groupBy(*by, lane).agg(column_sketches.alias("sketches"))
    partials = partials.select(*by, F.posexplode("sketches").alias("place", "sketch"))
    return _merge_partial_sketches(
        partials.select(*by, "place", "sketch.*").filter("count > 0"), [*by, "place"]
    )


def _sketch_aggregates(value: Column) -> list[Column]:
    """Build aggregates for count, min, max, sum and bracket bounds (``ends``, lower ones first)."""
    probs = [
        prob + sign * 2 * RANK_ERROR for sign in (-1, 1) for prob in QUANTILES.values()
    ]
    moments = [
        agg_fn(value).alias(agg_fn.__name__)
        for agg_fn in (F.count, F.min, F.max, F.sum)
    ]
    return [
        *moments,
        F.percentile_approx(value, probs, round(1 / RANK_ERROR)).alias("ends"),
    ]


def _merge_partial_sketches(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial sketches by ``keys``.

    An overall quantile lies between those of the parts, so bounds are merged with min and max.
    """
    bounds = [F.col("ends")[i] for i in range(2 * len(QUANTILES))]
    return partials.groupBy(*keys).agg(
        F.sum("count").alias("n_values"),
        F.min("min").alias("min_value"),
        F.max("max").alias("max_value"),
        (F.sum("sum") / F.sum("count")).alias("mean"),
        F.array(*map(F.min, bounds[: len(QUANTILES)])).alias("lows"),
        F.array(*map(F.max, bounds[len(QUANTILES) :])).alias("highs"),
    )


def _select_quantiles_by_group(
    values: DataFrame, sketches: DataFrame, keys: Sequence[str], narrow: Column
) -> DataFrame:
    """Compute the ``QUANTILES`` of each sketched group.

    If a quantile falls outside the brackets, ``missed`` is true and the group's results are
    invalid. Where ``narrow`` is false, the brackets are ignored and all values are counted.
    """
    cases = "".join(
        f" WHEN value < lows[{i}] THEN {i} WHEN value <= highs[{i}] THEN NULL"
        for i in range(len(QUANTILES))
    )
    gap = F.expr(f"CASE WHEN NOT narrow THEN NULL {cases} ELSE {len(QUANTILES)} END")
    brackets = sketches.select(*keys, "lows", "highs", narrow.alias("narrow"))
    # Represent each gap by its largest value.
    counts = (
        join_figures(values, brackets, keys, spread_by="value")
        .withColumn("gap", gap)
        .groupBy(*keys, "gap", F.expr("IF(gap IS NULL, value, NULL) AS bracketed"))
        .agg(F.max("value").alias("value"), F.count("*").alias("n"))
    )
    positions = (f"(total - 1) * {prob!r}D" for prob in QUANTILES.values())
    is_used = " OR ".join(
        f"before <= ceil({pos}) AND floor({pos}) < before + n" for pos in positions
    )
    quantiles = (quantile(prob).alias(name) for name, prob in QUANTILES.items())
    missed = F.expr(f"bool_or(gap IS NOT NULL AND ({is_used})) AS missed")
    return (
        cumulate(counts.drop("bracketed"), keys).groupBy(*keys).agg(*quantiles, missed)
    )


def _quantiles_from_brackets(
    df: DataFrame, brackets: Mapping[str, Brackets]
) -> dict[str, list[float]]:
    """Return the ``QUANTILES`` of each column whose brackets contain all the required values."""
    if not brackets:
        return {}
    probs, names = QUANTILES.values(), list(brackets)
    required_values = F.array(
        *(value for prob in probs for value in quantile_bounds(prob))
    )
    cumulative_counts = cumulate(bracketed_counts(df, brackets), ["place"])
    rows = (
        cumulative_counts.groupBy("place")
        .agg(F.array(*map(quantile, probs)), required_values)
        .collect()
    )
    return {
        names[col_idx]: quantiles
        for col_idx, quantiles, values in rows
        if all(
            any(low <= x <= high for low, high in brackets[names[col_idx]])
            for x in values
        )
    }
