"""Tests that centroid forecasts run multiple k-means iterations per scan with identical results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from soundshelf.kernels import lloyd
from soundshelf.kernels.courses import Course, Descent, summarize_trajectories
from soundshelf.kernels.labels import (
    assign_exact_labels,
    nearest,
    assign_approximate_labels,
    cluster_totals_by_set,
)
from soundshelf.kernels.leads import Screen
from soundshelf.operators import kmeans
from soundshelf.operators.kmeans import KMeansSettings, PointBlocks
from tests import brute_force
from tests.test_clustering import make_vectors_df

SEEDS = st.integers(0, 10**6)


@settings(deadline=None)
@given(
    SEEDS,
    st.sampled_from([1, 2, 3, 20, 300]),
    st.sampled_from([1e-30, 1e-21, 1, 5e18, 1e50]),
    st.sampled_from([0, 100]),
    st.sampled_from([0, 1e-6, 0.05, 5]),
)
def test_unambiguous_labels_are_stable_under_bounded_centroid_drift(
    seed, k, scale, offset, max_drift
):
    rng = np.random.default_rng(seed)
    centroid_sets = rng.normal(size=(2, k, 3))
    midpoints = centroid_sets[0, rng.integers(k, size=(2, 100))].mean(axis=0)
    points = scale * (
        np.vstack([rng.standard_t(3, (200, 3)), midpoints, centroid_sets[0, :5]])
        + offset
    )
    centroid_sets, drift_bounds = (
        scale * (centroid_sets + offset),
        scale * max_drift * rng.random((2, k)) ** 4,
    )
    screen = Screen.of(points)
    assignments = assign_approximate_labels(
        screen.coarse, centroid_sets, drift_bounds, scale * rng.random(2)
    )
    for centroids, drift, labels, is_ambiguous in zip(
        centroid_sets, drift_bounds, *assignments
    ):
        distances = brute_force.pairwise_distances(points, centroids)[~is_ambiguous]
        labels = labels[~is_ambiguous]
        worst_case_distances = distances + np.where(
            np.arange(k) == labels[:, None], drift, -drift
        )
        assert (worst_case_distances.argmin(axis=1) == labels).all()
    assert np.array_equal(
        assign_exact_labels(screen, centroid_sets),
        [nearest(points, centroid_set) for centroid_set in centroid_sets],
    )


@pytest.mark.parametrize("k", [1, 2, 7, 300])
def test_batched_cluster_totals_match_per_set_totals(k):
    rng = np.random.default_rng(k)
    points = rng.normal(size=(5000, 3))
    label_sets = rng.integers(k, size=(11, 5000))
    expected = [lloyd.cluster_totals(points, labels, k) for labels in label_sets]
    assert np.array(list(cluster_totals_by_set(points, label_sets, k))) == approx(
        np.array(expected), abs=1e-9
    )


@settings(deadline=None, max_examples=60)
@given(
    SEEDS, st.sampled_from([0, 30, 3000]), st.sampled_from([1, 12, 300]), st.booleans()
)
def test_iterations_match_lloyd_for_any_forecast(
    seed, max_borderline, max_rounds, use_bad_forecast
):
    rng = np.random.default_rng(seed)
    points = np.repeat(rng.standard_t(5, (1500, 3)), rng.integers(1, 4, 1500), axis=0)
    init_centroids = np.vstack([rng.normal(size=(5, 3)), [[999.0, 999, 999]]])
    run = Descent.starting_at(init_centroids, np.square(points).sum(), max_rounds)
    while not run.finished:
        trajectory = run.course(max_borderline)
        if use_bad_forecast and run.rounds:
            random_forecast = run.trail[-1] + rng.normal(0, 0.01, (4, 6, 3))
            margins = np.vstack([np.zeros((2, 6)), rng.uniform(0.01, 0.2, (4, 6))])
            trajectory = Course(
                np.vstack([run.trail[-2:], random_forecast]), margins, rng.random()
            )
        ((_, summary),) = summarize_trajectories(
            points, {0: trajectory}, max_borderline
        )
        assert len(summary.held) <= max_borderline
        run = run.advanced(trajectory, summary, max_borderline)
    labels, centroids = brute_force.lloyd_kmeans(points, init_centroids, max_rounds)
    assert (nearest(points, run.trail[-2]) == labels).all()
    assert run.totals[:, -1].tolist() == np.bincount(labels, minlength=6).tolist()
    assert run.trail[-1] == approx(centroids, abs=1e-11)


def test_large_sweep_matches_lloyd_without_storing_bounds(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_with_bounds", lambda *_: pytest.fail("bounds were stored")
    )
    points = np.random.default_rng(7).exponential(size=(100_000, 3)) - 1
    blocks = PointBlocks(make_vectors_df(spark, points).repartition(11))
    kmeans_settings = KMeansSettings(20, 15)
    inits = blocks.random_starts([3, 5], kmeans_settings)
    fits = {
        k: fit
        for batch in blocks.sweep([3, 5], kmeans_settings)
        for k, fit in batch.items()
    }
    for k in (3, 5):
        reference_fits = [
            brute_force.lloyd_kmeans(points, init, 15)
            for init in inits
            if len(init) == k
        ]
        labels, centroids = min(
            reference_fits, key=lambda ref: np.square(points - ref[1][ref[0]]).sum()
        )
        assert fits[k].centres == approx(
            np.array(sorted(centroids.tolist())), abs=1e-11
        )
        assert sorted(fits[k].sizes) == sorted(np.bincount(labels))


def test_scan_covers_multiple_iterations_with_low_borderline_limit(spark, monkeypatch):
    """Limit borderline points to 1% of the data to simulate a catalog of many millions of songs."""
    monkeypatch.setattr(kmeans, "BORDERLINE_PER_RUN", 1_000)
    monkeypatch.setattr(kmeans, "HELD_PER_RUN", 1_000)
    monkeypatch.setattr(kmeans, "FORECAST_FROM", 100_000)
    points = np.random.default_rng(8).normal(size=(100_000, 4))
    blocks = PointBlocks(make_vectors_df(spark, points).coalesce(2))
    scans = list(blocks._iterate([points[:6]], KMeansSettings(max_rounds=80)))
    labels, centroids = brute_force.lloyd_kmeans(points, points[:6], 80)
    fit = scans[-1][0]
    assert fit.centres == approx(centroids, abs=1e-11) and fit.rounds == 80
    assert fit.sizes.tolist() == np.bincount(labels).tolist()
    assert len(scans) < 0.6 * fit.rounds
