"""Tests for exact and approximate quantiles, capping, scaling, densities and correlations."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from soundshelf.operators.cleaning import Cleaner, minmax_scale
from soundshelf.operators.correlation import correlate
from soundshelf.operators.density import estimate_density_curves
from soundshelf.operators.distributions import (
    QUANTILES,
    compute_box_plot_stats,
    cumulate,
    describe,
    value_counts,
)
from soundshelf.operators.standardize import Standardizer
from soundshelf.plans import exploration, preparation
from soundshelf.runtime import create_small_df
from soundshelf.schema import AUDIO_FEATURES
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_reference_sql,
)
from tests.tables import read_rows

VALUES = [-50.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]


@pytest.fixture
def numbers(spark):
    rows = [(x, 0.1, None) for x in [*VALUES, None, nan, inf]]
    return create_small_df(spark, rows, "x double, constant double, empty double")


def test_box_plot_stats_match_known_values(numbers):
    box = compute_box_plot_stats(value_counts(numbers, ["x"]), ["feature"]).first()
    assert (box.p05, box.q1, box.median, box.q3, box.p95) == approx(
        (-27.05, 2.25, 4.5, 6.75, 58.6)
    )
    assert (box.lower_fence, box.upper_fence, box.mean) == approx((-4.5, 13.5, 8.6))
    assert (box.lower_whisker, box.upper_whisker, box.n_outliers, box.n_values) == (
        1,
        8,
        2,
        10,
    )


def test_capping_replaces_outliers_with_percentiles(numbers):
    capped = Cleaner.fit(numbers, numbers.columns).cap(numbers)
    assert_same_rows(
        capped, [(x, 0.1, None) for x in [-27.05, *VALUES[1:-1], 58.6, *[None] * 3]]
    )


def test_scaling_handles_constant_and_all_null_columns(numbers):
    expected = [((x + 50) / 150, None, None) for x in VALUES] + [(None, None, None)] * 3
    assert_same_rows(minmax_scale(numbers, [*numbers.columns, "absent"]), expected)
    assert_same_rows(Cleaner.fit(numbers, numbers.columns).scale(numbers), expected)
    standardizer = Standardizer.fit(numbers, numbers.columns)
    assert standardizer.moments == {"x": approx((8.6, 36.460633))}
    assert numbers.filter("x = 1").select(standardizer.vector()).first()[0][1:] == [
        0,
        0,
    ]


def test_cleaner_errors_list_missing_and_incorrectly_scaled_columns(numbers):
    with pytest.raises(ValueError, match="songs lacks the columns: tempo, energy"):
        Cleaner.fit(numbers, ["x", "tempo", "energy"], "songs")
    with pytest.raises(ValueError, match="do not span 0 to 1: x"):
        Cleaner.fit(numbers, ["x"]).verify_unit_range(numbers.filter("x > 0"))


def test_correlation_is_null_for_constant_or_all_null_column(numbers):
    actual = correlate(numbers, [("x", "x"), ("x", "constant"), ("x", "empty")])
    expected = [
        ("x", "x", 10, 1.0),
        ("x", "constant", 10, None),
        ("x", "empty", 0, None),
    ]
    assert_same_rows(actual, expected)


def test_density_matches_known_values_and_handles_constant_column(numbers):
    counts = value_counts(numbers, ["x", "constant"])
    curves = estimate_density_curves(
        counts, "feature", span=(0.0, 9.0), points=3
    ).filter("point = 1")
    midpoints = {row.feature: row for row in curves.collect()}
    assert midpoints["x"][2:] == approx((4.5, 1.906998, 0.096615), abs=1e-6)
    assert midpoints["constant"].bandwidth == approx(0.9 * 0.1 * 13**-0.2)


def test_quantiles_stay_exact_across_many_slices(spark):
    rng = np.random.default_rng(0)
    values = np.concatenate([1e9 + rng.normal(size=2000), np.full(1000, 1e9)])
    counts = value_counts(create_small_df(spark, zip(values), "x double"), ["x"])
    stats = describe(cumulate(counts, ["feature"], slice_rows=100), ["feature"]).first()
    expected = np.quantile(values, list(QUANTILES.values()))
    assert [stats[name] for name in QUANTILES] == approx(expected, abs=1e-6)


def assert_near_quantile(
    values: np.ndarray, probability: float, estimate: float
) -> None:
    assert (values < estimate).sum() <= len(values) * (probability + 0.001) + 1
    assert (values <= estimate).sum() >= len(values) * (probability - 0.001) - 1
    assert values.min() <= estimate <= values.max()


def test_approx_quantiles_are_within_rank_error_bound(spark, input_dir):
    songs_by_decade = {}
    for row in read_rows(input_dir, "songs"):
        if row["year"] is not None:
            songs_by_decade.setdefault(f"{row['year'] // 10 * 10}s", []).append(row)
    estimates = collect_rows(exploration.approx_quantiles(spark, input_dir))
    assert len(estimates) == len(songs_by_decade) * len(AUDIO_FEATURES) * 5
    for decade, feature, percentile, n_values, estimate in estimates:
        values = brute_force.finite_values(songs_by_decade[decade], feature)
        assert n_values == len(values)
        assert_near_quantile(values, percentile / 100, estimate)


def test_approx_capping_is_consistent_with_reported_quantiles(spark, input_dir, out):
    songs = read_rows(input_dir, "songs")
    report = preparation.approx_cap_outliers(spark, input_dir, output_dir=out).collect()
    capped = spark.read.parquet(f"{out}/capped_songs")
    means = capped.agg(*(F.avg(name).alias(name) for name in AUDIO_FEATURES)).first()
    assert len(report) == len(AUDIO_FEATURES) and capped.count() == len(songs)
    for row in report:
        values = brute_force.finite_values(songs, row.feature)
        for name in ("p05", "q1", "q3", "p95"):
            assert_near_quantile(values, QUANTILES[name], row[name])
        fence_offset = 1.5 * (row.q3 - row.q1) + 1e-9
        is_low = values < row.q1 - fence_offset
        is_high = values > row.q3 + fence_offset
        assert (row.n_values, row.n_low, row.n_high) == (
            len(values),
            is_low.sum(),
            is_high.sum(),
        )
        expected_mean = np.select([is_low, is_high], [row.p05, row.p95], values).mean()
        assert (row.capped_mean, means[row.feature]) == approx(
            (expected_mean, expected_mean)
        )


def test_binned_densities_are_close_to_exact_densities(spark, input_dir):
    songs = read_rows(input_dir, "songs")
    curves = sorted(collect_rows(exploration.approx_feature_density(spark, input_dir)))
    for feature in AUDIO_FEATURES:
        values = brute_force.finite_values(songs, feature)
        x, estimate = np.array([row[2:] for row in curves if row[0] == feature]).T
        assert x == approx(np.linspace(values.min(), values.max(), 512))
        expected = brute_force.density(values, x)
        assert np.abs(estimate - expected).max() <= 0.005 * expected.max()


def test_explore_catalog_reports_match_reference_sql(spark, awkward_dir, tmp_path):
    exploration.explore_catalog(spark, awkward_dir, output_dir=str(tmp_path))
    reports = list(tmp_path.iterdir())
    assert len(reports) == 8
    for report in reports:
        assert_matches_sql(
            spark.read.parquet(str(report)), get_reference_sql(report.name), awkward_dir
        )


def test_correlation_handles_large_offsets_and_nans_across_partitions(spark):
    rng = np.random.default_rng(0)
    values = (
        np.sort(rng.normal(size=(3000, 1)), axis=0)
        + rng.normal(size=(3000, 2))
        + [1e6, -3]
    )
    values[rng.random(values.shape) < 0.3] = np.nan
    df = create_small_df(
        spark, values.tolist(), "a double, b double"
    ).repartitionByRange(7, "a")
    complete_pairs = values[np.isfinite(values).all(axis=1)]
    expected = [("a", "b", len(complete_pairs), np.corrcoef(complete_pairs.T)[0, 1])]
    assert_same_rows(correlate(df, [("a", "b")]), expected)
