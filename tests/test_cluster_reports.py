"""Test silhouette widths, the Davies-Bouldin index and scatter plot data for a given clustering."""

from collections import Counter
from hashlib import md5
from math import floor

import numpy as np
import pytest
from pytest import approx

from soundshelf.operators import silhouette
from soundshelf.operators.clusters import (
    compute_cluster_stats,
    davies_bouldin_index,
    find_worst_overlaps,
)
from soundshelf.plans import cluster_reports
from soundshelf.runtime import create_small_df
from tests import brute_force
from tests.brute_force import Catalog
from tests.compare import assert_same_rows, collect_rows


def make_1d_points(spark, values, labels):
    rows = [(n, label, [float(x)]) for n, (x, label) in enumerate(zip(values, labels))]
    return create_small_df(spark, rows, "id int, label int, vector array<double>")


def silhouette_widths(points_df):
    return [
        row.width
        for row in sorted(
            silhouette.compute_sample_silhouette(points_df, "label").collect()
        )
    ]


def test_cluster_metrics_match_known_values(spark):
    points_df = make_1d_points(spark, [0, 1, 5, 20, 22, 27], [1, 1, 1, 2, 2, 2])
    assert silhouette_widths(points_df) == approx(
        [0.869565, 0.886364, 0.75, 0.75, 0.825, 0.76], abs=1e-6
    )
    overlaps = find_worst_overlaps(compute_cluster_stats(points_df, "label", 1))
    assert davies_bouldin_index(overlaps) == approx(0.243056, abs=1e-6)


def test_degenerate_clusterings(spark):
    assert silhouette_widths(make_1d_points(spark, [1, 2], [1, 1])) == [None, None]
    coincident_df = make_1d_points(spark, [0.7, 0.7, 0.7, 0.7, 9], [1, 1, 2, 2, 3])
    assert silhouette_widths(coincident_df) == [0, 0, 0, 0, 0]
    overlaps = find_worst_overlaps(
        compute_cluster_stats(coincident_df.filter("label < 3"), "label", 1)
    )
    assert overlaps == [(None, None)] * 2 and davies_bouldin_index(overlaps) is None


def test_rejects_sample_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "MAX_PANEL_ROWS", 2)
    with pytest.raises(ValueError, match="at most 2"):
        silhouette_widths(make_1d_points(spark, [1, 2, 3], [1, 1, 2]))


def test_sampled_silhouette_widths_match_brute_force(spark, input_dir):
    catalog = Catalog.read(input_dir)
    ids, labels = catalog.ids, catalog.shelves
    hash_order = sorted(
        np.flatnonzero(labels), key=lambda i: md5(f"42:{ids[i]}".encode()).hexdigest()
    )
    sample_indices = hash_order[:10_000]
    widths = brute_force.silhouette(
        catalog.scores()[sample_indices], labels[sample_indices]
    )
    expected = [
        (ids[i], int(labels[i]), width, widths.mean())
        for i, width in zip(sample_indices, widths)
    ]
    assert_same_rows(cluster_reports.silhouette_widths(spark, input_dir), expected)


def test_approx_silhouette_is_within_tolerance_for_each_cluster(spark, input_dir):
    catalog = Catalog.read(input_dir)
    labels = catalog.shelves[catalog.shelves > 0]
    widths = brute_force.silhouette(catalog.scores()[catalog.shelves > 0], labels)
    expected = [
        (
            label,
            (labels == label).sum(),
            approx(widths[labels == label].mean(), abs=0.01),
        )
        for label in np.unique(labels)
    ]
    for n_representatives in (silhouette.STAND_INS, 256):
        actual_df = cluster_reports.approx_silhouette(
            spark, input_dir, stand_ins=n_representatives
        )
        assert sorted(collect_rows(actual_df)) == expected


def test_davies_bouldin_uses_root_mean_square_scatter(spark, input_dir):
    catalog = Catalog.read(input_dir)
    scores, labels = catalog.scores(), catalog.shelves
    members = {
        int(label): scores[labels == label] for label in np.unique(labels) if label
    }
    scatter = {
        label: np.sqrt(points.var(axis=0).sum()) for label, points in members.items()
    }

    def similarity(a: int, b: int) -> float:
        return (scatter[a] + scatter[b]) / np.linalg.norm(
            members[a].mean(0) - members[b].mean(0)
        )

    most_similar = {
        a: max(set(members) - {a}, key=lambda b: similarity(a, b)) for a in members
    }
    index = np.mean([similarity(a, b) for a, b in most_similar.items()])
    expected = [
        (a, len(members[a]), scatter[a], b, similarity(a, b), index)
        for a, b in most_similar.items()
    ]
    assert_same_rows(cluster_reports.davies_bouldin(spark, input_dir), expected)


def test_projection_and_scatter_grid_match_reference(spark, input_dir):
    catalog = Catalog.read(input_dir)
    points, cell_counts = [], Counter()
    for row, (x, y, *_) in zip(catalog.rows, catalog.scores()):
        if label := row["cluster_shelf"]:
            raw = [
                row[name] for name in ("danceability", "energy", "valence", "loudness")
            ]
            points.append((row["id"], label, x, y, *raw))
            cell_counts["pca", label, floor(4 * x), floor(4 * y)] += 1
            cell_counts[
                "danceability_energy", label, floor(64 * raw[0]), floor(64 * raw[1])
            ] += 1
            cell_counts[
                "valence_loudness", label, floor(64 * raw[2]), floor(raw[3])
            ] += 1
    assert_same_rows(cluster_reports.cluster_projection(spark, input_dir), points)
    grid = [(*cell, count) for cell, count in cell_counts.items()]
    assert_same_rows(cluster_reports.cluster_scatter_grid(spark, input_dir), grid)
