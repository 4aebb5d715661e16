"""Quantiles selected within sketch bounds match a full sort, even when the sketch is inaccurate."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pytest import approx

from soundshelf import runtime
from soundshelf.operators import joins, selection
from soundshelf.operators.correlation import correlate
from soundshelf.operators.distributions import QUANTILES
from soundshelf.operators.selection import (
    describe_columns,
    compute_group_box_plot_stats,
)

N_ROWS = 60_002
_RNG = np.random.default_rng(0)
COLUMNS = {
    "smooth": _RNG.normal(size=N_ROWS),
    "in order": np.arange(N_ROWS) * 1e300 / N_ROWS,
    "a.third": np.where(
        _RNG.random(N_ROWS) < 1 / 3, 0.5, _RNG.exponential(size=N_ROWS)
    ),
    "step": np.where(np.arange(N_ROWS) % 2, -0.0, 7.0),
    "constant": np.full(N_ROWS, 0.1),
    "gappy": _RNG.normal(size=N_ROWS)
    + _RNG.choice([0, 0, np.nan, np.inf, -np.inf], N_ROWS),
    "few": np.where(np.arange(N_ROWS) < 4, np.arange(N_ROWS), np.nan),
    "none": np.full(N_ROWS, np.nan),
}
# Two large groups, a three-row group and a single-row group. Group 0 is stored as null.
GROUPS = np.concatenate([[3, 3, 3, 4], _RNG.choice(3, N_ROWS - 4, p=[0.05, 0.35, 0.6])])


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("numbers")
    table = pa.table(COLUMNS | {"group": pa.array(GROUPS, mask=GROUPS == 0)})
    for part, row_indices in enumerate(np.array_split(np.arange(N_ROWS), 6)):
        pq.write_table(table.take(row_indices), data_dir / f"{part}.parquet")
    return spark.read.parquet(str(data_dir))


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the number of value-count rows sorted in each selection pass."""
    row_counts = []
    original_cumulate = selection.cumulate

    def cumulate_spy(counts, by):
        row_counts.append(counts.count())
        return original_cumulate(counts, by)

    monkeypatch.setattr(selection, "cumulate", cumulate_spy)
    return row_counts


def assert_exact_summary(df) -> None:
    actual = {row.feature: row for row in describe_columns(df, list(COLUMNS)).collect()}
    assert actual.keys() == COLUMNS.keys() - {"none"}
    for name, row in actual.items():
        values = COLUMNS[name][np.isfinite(COLUMNS[name])]
        assert row[1:4] == (len(values), values.min(), values.max())
        assert row.mean == approx(values.mean())
        expected = np.quantile(values, list(QUANTILES.values()))
        assert [row[quantile] for quantile in QUANTILES] == approx(
            expected, rel=1e-12, abs=0
        )


def test_single_selection_pass_sorts_about_one_percent_of_values(numbers, shuffled):
    assert_exact_summary(numbers)
    assert len(shuffled) == 1
    assert shuffled[0] < 0.015 * sum(
        len(np.unique(values)) for values in COLUMNS.values()
    )


def test_inaccurate_sketch_bounds_trigger_rescan_with_exact_result(
    numbers, shuffled, monkeypatch
):
    original_sketches = selection._sketches

    def make_inaccurate_sketches(*args) -> dict:
        sketches = original_sketches(*args)
        wrong_bounds = {
            "lows": [0.1, 0.2, 0.3, 0.4, 0.5],
            "highs": [0.15, 0.25, 0.35, 0.45, 0.55],
        }
        return sketches | {
            name: Row(**(sketches[name].asDict() | wrong_bounds))
            for name in ("smooth", "step")
        }

    monkeypatch.setattr(selection, "_sketches", make_inaccurate_sketches)
    assert_exact_summary(numbers)
    assert shuffled[1] == N_ROWS + 2


def test_summaries_merged_in_buckets_give_same_statistics(
    numbers, shuffled, monkeypatch
):
    monkeypatch.setattr(runtime, "LANE_BYTES", runtime.input_bytes(numbers) // 2)
    assert runtime.merge_bucket_count(numbers) == 3
    assert_exact_summary(numbers)
    assert len(shuffled) == 1
    pairs = [("smooth", "a.third"), ("smooth", "constant"), ("none", "smooth")]
    actual = {row[:2]: row[2:] for row in correlate(numbers, pairs).collect()}
    expected = np.corrcoef(COLUMNS["smooth"], COLUMNS["a.third"])[0, 1]
    assert [actual[pair] for pair in pairs] == [
        (N_ROWS, approx(expected)),
        (N_ROWS, None),
        (0, None),
    ]


def assert_exact_boxplot_stats(df) -> None:
    expected = {}
    for group in (1, 2, 3, 4):
        for name, column in COLUMNS.items():
            if len(values := column[np.isfinite(column) & (GROUPS == group)]):
                _, q1, _, q3, _ = quantiles = np.quantile(
                    values, list(QUANTILES.values())
                )
                iqr_margin = 1.5 * (q3 - q1) + 1e-9
                inliers = values[
                    (values >= q1 - iqr_margin) & (values <= q3 + iqr_margin)
                ]
                whisker_stats = inliers.min(), inliers.max(), len(values) - len(inliers)
                stats = len(values), values.mean(), *quantiles, *whisker_stats
                expected[group, name] = approx(stats, rel=1e-9, abs=0)
    stat_cols = (
        "n_values",
        "mean",
        *QUANTILES,
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )
    stats_df = compute_group_box_plot_stats(df, list(COLUMNS), ["group"]).select(
        "group", "feature", *stat_cols
    )
    assert {row[:2]: row[2:] for row in stats_df.collect()} == expected


def test_grouped_box_plots_sort_about_one_percent_of_values(numbers, shuffled):
    assert_exact_boxplot_stats(numbers)
    assert len(shuffled) == 1
    assert shuffled[0] < 0.015 * sum(
        len(np.unique(values)) for values in COLUMNS.values()
    )


def test_only_groups_with_inaccurate_bounds_are_recounted(
    numbers, shuffled, monkeypatch
):
    original_sketches = selection._group_sketches

    def make_inaccurate_sketches(*args):
        shift_condition = "group = 1 AND place = 0"
        shift_template = f"IF({shift_condition}, transform({{0}}, x -> x + 0.1), {{0}})"
        shifted_bounds = {
            name: F.expr(shift_template.format(name)) for name in ("lows", "highs")
        }
        return original_sketches(*args).withColumns(shifted_bounds)

    monkeypatch.setattr(selection, "_group_sketches", make_inaccurate_sketches)
    assert_exact_boxplot_stats(numbers)
    assert shuffled[1] == (GROUPS == 1).sum()


def test_bounds_above_broadcast_limit_are_joined_correctly(numbers, monkeypatch):
    monkeypatch.setattr(
        selection, "join_figures", partial(joins.join_figures, broadcast_rows=0)
    )
    assert_exact_boxplot_stats(numbers)


def test_no_rows_or_no_columns_returns_empty_result(numbers):
    assert compute_group_box_plot_stats(
        numbers.limit(0), ["smooth"], ["group"]
    ).isEmpty()
    assert describe_columns(numbers.limit(0), ["smooth"]).isEmpty()
    assert describe_columns(numbers, []).isEmpty()
