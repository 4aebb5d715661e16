"""Tests for PCA, k-means and the jobs built on them."""

from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from soundshelf.operators import kmeans
from soundshelf.operators.clusters import adjusted_rand_index, align_cluster_labels
from soundshelf.operators.kmeans import KMeansSettings, PointBlocks, fit_kmeans
from soundshelf.operators.model_selection import ClusteringScore, best_k
from soundshelf.operators.pca import PrincipalComponents
from soundshelf.plans import clustering, reduction
from soundshelf.runtime import create_small_df
from soundshelf.schema import MODEL_FEATURES
from soundshelf.sources.snapshots import SnapshotTable
from tests import brute_force
from tests.brute_force import Catalog
from tests.compare import assert_same_rows, collect_rows
from tests.tables import iter_same_metadata_exports, read_rows, song, write_tables


def make_vectors_df(spark, vectors):
    rows = enumerate(np.array(vectors).tolist())
    return create_small_df(spark, rows, "id long, vector array<double>")


def assert_good_clustering(
    points: np.ndarray, labels, k: int, min_stable_fraction: float = 1.0
) -> np.ndarray:
    """Check 1-based labels against a reference fit; return each point's distance to its centroid."""
    labels = np.array(labels) - 1
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    distances = brute_force.pairwise_distances(points, centroids)
    assert np.mean(distances.argmin(axis=1) == labels) >= min_stable_fraction
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.square(assigned_distances).sum() <= 1.1 * brute_force.best_kmeans_cost(
        points, k
    )
    return assigned_distances


@pytest.fixture(scope="module")
def four_groups(tmp_path_factory) -> str:
    """Synthetic songs in four well-separated clusters, plus a duplicate and an incomplete song."""
    rng = np.random.default_rng(0)
    values = np.repeat(rng.integers(0, 1000, (4, 13)), 40, axis=0) + rng.integers(
        0, 20, (160, 13)
    )
    features = [dict(zip(MODEL_FEATURES, row)) for row in values.tolist()]
    songs = [song(f"s{n:03}", **row) for n, row in enumerate(features)]
    songs += [songs[0], song("broken", tempo=float("nan"))]
    return write_tables(tmp_path_factory.mktemp("groups"), songs=songs)


def test_pca_matches_worked_example(spark):
    rows = [(1, 2, 1), (2, 4, -1), (3, 6, -1), (4, 8, 1)]
    df = create_small_df(spark, rows, "a int, b int, c int")
    model = PrincipalComponents.fit(df, ["a", "b", "c"])
    assert model.variances == approx([2, 1, 0]) and model.n_kept() == 2
    pc1_scores = [scores[0] for (scores,) in collect_rows(df.select(model.scores()))]
    assert pc1_scores == approx([-1.643168, -0.547723, 0.547723, 1.643168], abs=1e-6)


def test_pca_fit_rejects_constant_and_missing_features(spark):
    df = create_small_df(spark, [(n, 0.1) for n in range(30)], "a int, flat double")
    with pytest.raises(ValueError, match="constant features .*: flat"):
        PrincipalComponents.fit(df, ["a", "flat"])
    with pytest.raises(ValueError, match="lacks the columns: tempo"):
        PrincipalComponents.fit(df, ["a", "tempo"])


def test_pca_matches_svd(spark, input_dir, out):
    catalog = Catalog.read(input_dir)
    (variances, loadings), scores = catalog.components(), catalog.scores()
    variance_ratios = variances / 13
    is_retained = [c < scores.shape[1] for c in range(13)]
    assert_same_rows(
        reduction.pca_explained_variance(spark, input_dir),
        zip(
            range(1, 14),
            variances,
            variance_ratios,
            variance_ratios.cumsum(),
            is_retained,
        ),
    )
    feature_stats = list(
        zip(MODEL_FEATURES, catalog.raw.mean(0), catalog.raw.std(0, ddof=1))
    )
    assert_same_rows(
        reduction.pca_loadings(spark, input_dir, output_dir=out),
        [
            (c + 1, feature_stats[f][0], x, *feature_stats[f][1:])
            for (c, f), x in np.ndenumerate(loadings)
        ],
    )
    saved_model = PrincipalComponents.from_table(
        spark.read.parquet(f"{out}/components")
    )
    assert saved_model.features == MODEL_FEATURES and saved_model.loadings == approx(
        loadings
    )
    ids = catalog.ids
    expected = [(ids[row], c + 1, value) for (row, c), value in np.ndenumerate(scores)]
    assert_same_rows(reduction.pca_scores(spark, input_dir), expected)


def test_kmeans_matches_worked_example(spark):
    points_df = make_vectors_df(spark, [[0.0], [1], [5], [20], [22], [27]])
    fit = fit_kmeans(points_df, 2)
    assert (fit.centres.ravel().tolist(), fit.cost) == ([2, 23], approx(40))
    assert (
        collect_rows(points_df.select(fit.assign("vector").label))
        == [(1,)] * 3 + [(2,)] * 3
    )


@pytest.mark.parametrize(
    ("max_rounds", "borderline"), [(300, 100_000), (9, 100_000), (4, 0)]
)
def test_iterating_on_borderline_points_matches_lloyd(
    spark, monkeypatch, max_rounds, borderline
):
    monkeypatch.setattr(kmeans, "BORDERLINE_PER_RUN", borderline)
    points = np.random.default_rng(0).normal(size=(4000, 3))
    init_centroids = np.vstack([points[:5], [[99.0, 99, 99]]])
    fit = PointBlocks(make_vectors_df(spark, points)).refine(
        init_centroids, KMeansSettings(max_rounds=max_rounds)
    )
    labels, centroids = brute_force.lloyd_kmeans(points, init_centroids, max_rounds)
    assert fit.centres == approx(centroids, abs=1e-12)
    assert fit.sizes.tolist() == np.bincount(labels, minlength=6).tolist()
    assert fit.cost == approx(np.square(points - centroids[labels]).sum())


def test_every_restart_samples_and_converges_on_full_dataset(spark):
    points = np.random.default_rng(2).exponential(size=(12_000, 2)) - 1
    blocks = PointBlocks(make_vectors_df(spark, points))
    settings = KMeansSettings(starts=3)
    inits = blocks.random_starts([4], settings)
    reference_fits = [brute_force.lloyd_kmeans(points, init) for init in inits]
    labels, centroids = min(
        reference_fits, key=lambda ref: np.square(points - ref[1][ref[0]]).sum()
    )
    fit = blocks.best_of_starts(4, settings)
    assert fit.centres == approx(np.array(sorted(centroids.tolist())), abs=1e-12)
    assert sorted(fit.sizes) == sorted(np.bincount(labels))

    multi_k_inits = [
        init for init in blocks.random_starts([9, 4], settings) if len(init) == 4
    ]
    assert np.array_equal(multi_k_inits, inits)
    sampled_centroids = np.vstack(
        blocks.random_starts([2000], KMeansSettings(starts=20))
    )
    assert len(set(map(tuple, sampled_centroids)) & set(map(tuple, points))) > 11_500


def test_kmeans_is_independent_of_partitioning(spark):
    points_df = make_vectors_df(
        spark, np.random.default_rng(1).exponential(size=(1500, 2))
    )
    first_fit, second_fit = (fit_kmeans(points_df.repartition(n), 3) for n in (2, 7))
    assert first_fit.centres == approx(second_fit.centres, abs=1e-12)


def test_kmeans_init_handles_mostly_duplicate_points(spark):
    points_df = make_vectors_df(spark, [[0.0]] * 3000 + [[5.0], [9.0]])
    assert fit_kmeans(points_df, 3).centres.ravel().tolist() == [0, 5, 9]
    with pytest.raises(ValueError, match="4 clusters from 3 distinct"):
        fit_kmeans(points_df, 4)


def test_kmeans_fit_converges_to_low_cost_solution(spark, input_dir):
    catalog = Catalog.read(input_dir)
    ids, labels, distances = zip(
        *sorted(collect_rows(clustering.kmeans_fit(spark, input_dir)))
    )
    assert list(ids) == catalog.ids
    assert distances == approx(
        assert_good_clustering(catalog.scores(), labels, 10), abs=1e-9
    )


def test_kmeans_from_shelves_matches_lloyd(spark, input_dir):
    catalog = Catalog.read(input_dir)
    points = catalog.zscores()
    shelves = catalog.shelves
    shelf_ids = np.unique(shelves[shelves > 0])
    init_centroids = np.array(
        [points[shelves == shelf_id].mean(axis=0) for shelf_id in shelf_ids]
    )
    labels, centroids = brute_force.lloyd_kmeans(points, init_centroids)
    distances = np.linalg.norm(points - centroids[labels], axis=1)
    original_shelves = [row["cluster_shelf"] for row in catalog.rows]
    expected = zip(catalog.ids, original_shelves, shelf_ids[labels].tolist(), distances)
    assert_same_rows(clustering.kmeans_from_shelves(spark, input_dir), expected)


def test_sweep_costs_are_close_to_reference_fits(spark, little_dir):
    scores = Catalog.read(little_dir).scores()
    metrics = sorted(clustering.k_sweep(spark, little_dir).collect())
    assert [(row.k, row.n_songs) for row in metrics] == [
        (k, len(scores)) for k in range(2, 21)
    ]
    assert [row for row in metrics if row.is_best] == [
        max(metrics, key=lambda row: row.silhouette)
    ]
    for row in metrics:
        assert row.cost == approx(brute_force.best_kmeans_cost(scores, row.k), rel=0.1)
        assert -1 <= row.silhouette <= 1 and row.davies_bouldin >= 0


@pytest.fixture
def swept(monkeypatch) -> list[list[int]]:
    """Record the k values passed to each ``PointBlocks.sweep`` call."""
    calls, original_sweep = [], PointBlocks.sweep

    def sweep_spy(blocks, ks, settings):
        calls.append(list(ks))
        return original_sweep(blocks, ks, settings)

    monkeypatch.setattr(PointBlocks, "sweep", sweep_spy)
    return calls


def test_resumed_sweep_fits_only_missing_k_values(
    spark, small_dir, out, stop_at, swept
):
    stop_at(SnapshotTable, "publish", after=True)
    with pytest.raises(RuntimeError, match="stopped"):
        clustering.k_sweep(spark, small_dir, ks=[1, 12], output_dir=out)
    for _ in range(2):
        metrics_df = clustering.k_sweep(spark, small_dir, ks=[1, 12], output_dir=out)
        assert_same_rows(metrics_df.select("k", "is_best"), [(1, False), (12, True)])
    clustering.k_sweep(spark, small_dir, ks=[1], seed=1, output_dir=out)
    assert swept == [[1, 12], [12], [1]]


@pytest.mark.parametrize(
    ("job", "options", "sweeps"),
    [
        (clustering.k_sweep, {"ks": [2]}, [[2]] * 2),
        (clustering.cluster_catalog, {"ks": [2, 3]}, [[2, 3]] * 2),
        (clustering.cluster_and_recommend, {"k": 2}, [[2]] * 2),
    ],
)
def test_checkpoint_is_not_reused_when_input_changes(
    spark, tmp_path, out, monkeypatch, swept, job, options, sweeps
):
    monkeypatch.setattr(clustering._SweepCheckpoint, "close", lambda self: None)
    for input_dir in iter_same_metadata_exports(tmp_path / "in"):
        job(spark, input_dir, output_dir=out, **options)
    assert swept == sweeps


def test_best_k_breaks_ties_by_smallest_k():
    silhouettes = {5: 0.4, 3: 0.4, 2: None, 4: -0.1}
    assert (
        best_k(
            ClusteringScore(k, 1, 0.0, value, None) for k, value in silhouettes.items()
        )
        == 3
    )


def test_clusters_are_reused_only_from_completed_runs(spark, awkward_dir, out, stop_at):
    clustering.cluster_and_recommend(spark, awkward_dir, output_dir=out)
    stop_at(clustering, "write_table")
    with pytest.raises(RuntimeError, match="stopped"):
        clustering.cluster_and_recommend(spark, awkward_dir, output_dir=out, k=3)
    result = sorted(
        collect_rows(
            clustering.cluster_and_recommend(spark, awkward_dir, output_dir=out)
        )
    )
    stop_at(PointBlocks, "sweep")
    assert_same_rows(
        clustering.cluster_and_recommend(spark, awkward_dir, output_dir=out), result
    )

    catalog = Catalog.read(awkward_dir)
    labels = [row[1] for row in result]
    assert_good_clustering(catalog.scores(), labels, 10)
    points = list(zip(catalog.ids, labels, catalog.raw))
    popularity = {row["id"]: row["popularity"] for row in catalog.rows}
    requested_ids = {row["song_id"] for row in read_rows(awkward_dir, "song_requests")}
    for point, (id_, _, recommended, precision) in zip(points, result):
        if id_ not in requested_ids:
            assert recommended is None and precision is None
            continue
        assert recommended == [
            row[2] for row in brute_force.neighbours([point], points, 5)
        ]
        hits = [
            abs(popularity[r] - popularity[id_]) * 10 <= popularity[id_]
            for r in recommended
        ]
        assert precision == approx(sum(hits) / max(len(hits), 1))


def test_cluster_stability_matches_pairwise_adjusted_rand_index(spark, little_dir):
    scores = Catalog.read(little_dir).scores()
    _, labels_a, labels_b, ari_values = zip(
        *sorted(collect_rows(clustering.cluster_stability(spark, little_dir)))
    )
    assert_good_clustering(scores, labels_a, 10)
    assert_good_clustering(scores, labels_b, 10)
    a, b = (
        np.array([x == y for x, y in combinations(labels, 2)])
        for labels in (labels_a, labels_b)
    )
    chance_agreement = a.mean() * b.mean()
    expected = ((a & b).mean() - chance_agreement) / (
        (a.mean() + b.mean()) / 2 - chance_agreement
    )
    assert list(set(ari_values)) == [approx(expected)]
    assert adjusted_rand_index(np.array([[0, 5], [7, 0]])) == 1


@given(
    k=st.integers(1, 6),
    most=st.sampled_from([2, 10, 10**12]),
    seed=st.integers(0, 10**6),
)
def test_label_alignment_maximises_overlap(k, most, seed):
    counts = np.random.default_rng(seed).integers(0, most, (k, k))
    labels = np.array(align_cluster_labels(counts)) - 1
    max_overlap = (
        counts[np.array(list(permutations(range(k)))), range(k)].sum(axis=1).max()
    )
    assert (
        sorted(labels) == list(range(k))
        and counts[labels, range(k)].sum() == max_overlap
    )
