"""K-means clustering jobs. Unless stated otherwise, songs are clustered on their PCA scores."""

import logging
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.operators import recommend
from soundshelf.operators.catalog import (
    to_feature_vectors,
    filter_complete_rows,
    get_complete_songs,
    incomplete_songs,
)
from soundshelf.operators.clusters import (
    adjusted_rand_index,
    compute_cluster_stats,
    build_contingency_matrix,
    align_cluster_labels,
)
from soundshelf.operators.kmeans import (
    DEFAULT_K,
    Clustering,
    KMeansSettings,
    PointBlocks,
    fit_kmeans,
)
from soundshelf.operators.model_selection import (
    SCORE_SCHEMA,
    ClusteringScore,
    best_k,
    sweep_k,
)
from soundshelf.operators.pca import PrincipalComponents
from soundshelf.operators.precision import neighbour_precision
from soundshelf.operators.sampling import DEFAULT_SEED
from soundshelf.operators.standardize import Standardizer
from soundshelf.plans.inputs import (
    load_model_songs,
    filter_requested_songs,
    load_updated_songs,
)
from soundshelf.runtime import (
    run_concurrently,
    materialize,
    output_folder,
    create_small_df,
)
from soundshelf.schema import MODEL_FEATURES, label_column
from soundshelf.sources import files
from soundshelf.sources.cluster_folders import ClusterFolders
from soundshelf.sources.csv_files import write_csv
from soundshelf.sources.snapshots import SnapshotTable
from soundshelf.sources.tables import fingerprint, read_table, write_table

log = logging.getLogger(__name__)

SWEEP_KS = range(2, 21)
LABEL = label_column("kmeans")


class _ReducedCatalog:
    """The complete songs, their fitted PCA model, and their PCA scores prepared for k-means."""

    def __init__(self, spark: SparkSession, input_dir: str, *columns: str):
        self.columns = columns
        self.songs = load_model_songs(spark, input_dir, *columns)
        self.components = PrincipalComponents.fit(self.songs, MODEL_FEATURES)
        self.points = PointBlocks(
            to_feature_vectors(self.songs, vector=self.components.scores())
        )

    def labelled(self, model: Clustering) -> DataFrame:
        """Return the songs' ``columns`` with their cluster label and 2D PCA coordinates."""
        new_cols = {LABEL: model.assign(self.components.scores()).label}
        new_cols |= self.components.map_position()
        return self.songs.withColumns(new_cols).select(
            *dict.fromkeys([*self.columns, *new_cols])
        )


def kmeans_fit(
    spark: SparkSession, input_dir: str, *, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the catalog into ``k`` clusters, keeping the best of ten random initializations.

    Each one runs until no label changes, for at most 300 iterations.
    """
    points = _ReducedCatalog(spark, input_dir).points
    model = points.best_of_starts(k, KMeansSettings(seed=seed))
    assigned = points.rows.withColumn("place", model.assign("vector"))
    return assigned.select("id", F.col("place.label").alias(LABEL), "place.distance")


def k_sweep(
    spark: SparkSession,
    input_dir: str,
    *,
    ks: Sequence[int] = SWEEP_KS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every cluster count in ``ks``, flag the best, and write the ``metrics`` table.

    Each k is checkpointed as soon as it finishes. A rerun with the same ``output_dir``, input and
    settings fits only the remaining values of k.
    """
    output_dir = output_folder(spark, output_dir, "k_sweep")
    sweep = _SweepCheckpoint(
        spark, input_dir, output_dir, ks, KMeansSettings(seed=seed)
    )
    if sweep.pending:
        sweep.finish(_ReducedCatalog(spark, input_dir).points)
    metrics = sweep.table().withColumn("is_best", F.col("k") == sweep.best_k())
    return write_table(metrics, output_dir, "metrics")


class _SweepCheckpoint:
    """Scores of a sweep over k, checkpointed in the output directory so the sweep can resume."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        ks: Sequence[int],
        settings: KMeansSettings,
    ):
        run_key = fingerprint(
            filter_complete_rows(read_table(spark, input_dir, "songs")), settings
        )
        self.spark = spark
        self.ks = sorted(set(ks))
        self.settings = settings
        self.progress = SnapshotTable(spark, f"{output_dir}/sweep_progress/{run_key}")
        saved = self.progress.current()
        self.scores = (
            {}
            if saved is None
            else {row.k: ClusteringScore(*row) for row in saved.collect()}
        )

    @property
    def pending(self) -> list[int]:
        """The values of k without a saved score."""
        return [k for k in self.ks if k not in self.scores]

    def finish(self, points: PointBlocks) -> None:
        """Fit and score the pending values of k, checkpointing after every step."""
        for scores in sweep_k(points, self.pending, self.settings):
            for score in scores:
                log.info("finished %s", score)
                self.scores[score.k] = score
            self.progress.publish(self._as_table(self.scores))

    def close(self) -> None:
        """Clear the checkpoint so the next run starts from scratch instead of resuming."""
        self.progress.publish(self._as_table([]))

    def table(self) -> DataFrame:
        """Return one row of scores per k."""
        return self._as_table(self.ks)

    def best_k(self) -> int:
        """Return the k with the highest silhouette score."""
        return best_k(self.scores[k] for k in self.ks)

    def _as_table(self, ks: Iterable[int]) -> DataFrame:
        return create_small_df(
            self.spark, [self.scores[k] for k in ks], SCORE_SCHEMA
        ).coalesce(1)


def cluster_catalog(
    spark: SparkSession,
    input_dir: str,
    *,
    ks: Sequence[int] = SWEEP_KS,
    seed: int = DEFAULT_SEED,
    file_format: str = "parquet",
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline: standardize, apply PCA, select k by silhouette, label and write.

    Overwrites ``incomplete_songs``, ``metrics.csv``, ``clusters`` (one directory per label) and
    ``labelled/songs.csv``, whose directory can be the input of other jobs with the cluster type
    ``kmeans``. The clusters' ``file_format`` is ``parquet`` or ``csv``. An interrupted sweep over
    ``ks`` resumes as in :func:`k_sweep`; after a completed run, everything is recomputed.
    """
    output_dir = output_folder(spark, output_dir, "cluster_catalog")
    raw_songs = read_table(spark, input_dir, "songs")
    catalog = _ReducedCatalog(spark, input_dir, *raw_songs.columns)
    n_excluded = write_table(
        incomplete_songs(raw_songs), output_dir, "incomplete_songs"
    ).count()
    log.info(
        "clustering %d songs; %d incomplete ones set aside",
        catalog.points.count,
        n_excluded,
    )

    sweep = _SweepCheckpoint(
        spark, input_dir, output_dir, ks, KMeansSettings(seed=seed)
    )
    if sweep.pending:
        sweep.finish(catalog.points)
    model = catalog.points.best_of_starts(sweep.best_k(), sweep.settings)
    labelled = materialize(catalog.labelled(model))
    metrics = sweep.table().select("k", "silhouette", "davies_bouldin")
    run_concurrently(
        spark,
        lambda: write_csv(metrics, output_dir, "metrics.csv"),
        lambda: write_csv(labelled, output_dir, "labelled/songs.csv"),
        lambda: ClusterFolders(spark, output_dir, "kmeans", file_format).write(
            labelled
        ),
    )
    sweep.close()
    return labelled.select("id", LABEL, "pca_x", "pca_y")


def cluster_and_recommend(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    top_n: int = recommend.TOP_N,
) -> DataFrame:
    """Cluster the raw songs, write them, and return scored recommendations for the requested ids.

    A success marker is written only after both ``clusters`` and ``labelled_songs``. A later run
    with the same songs, ``k`` and seed reuses them; any other run reclusters from scratch.
    """
    output_dir = output_folder(spark, output_dir, "cluster_and_recommend")
    folders = ClusterFolders(spark, output_dir, "kmeans")
    raw_songs = read_table(spark, input_dir, "songs")
    success_marker = f"CLUSTERED_{fingerprint(raw_songs, k, seed)}"
    if not files.has_marker(spark, folders.path, success_marker):
        catalog = _ReducedCatalog(spark, input_dir, *raw_songs.columns)
        model = catalog.points.best_of_starts(k, KMeansSettings(seed=seed))
        # Write the cluster folders first: overwriting them clears the previous run's marker.
        folders.write(catalog.labelled(model))
        write_table(folders.read(), output_dir, "labelled_songs")
        files.mark(spark, folders.path, success_marker)

    songs = folders.read().select("id", LABEL, *MODEL_FEATURES)
    seeds = filter_requested_songs(spark, input_dir, songs)
    recommendations = recommend.recommend_within_cluster(
        seeds, songs, LABEL, top_n, show=["popularity"]
    ).select(
        "id",
        F.col("neighbours.id").alias("recommended"),
        neighbour_precision().alias("precision_at_k"),
    )
    return songs.select("id", LABEL).join(recommendations, "id", "left")


def kmeans_from_shelves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refine the editorial shelves with k-means on z-scores, initialized at the shelf centroids.

    Clusters keep their shelf's label, so the result shows which shelf each song's features match.
    """
    shelf = label_column("shelf")
    songs = load_model_songs(spark, input_dir, shelf)
    points = to_feature_vectors(
        songs, shelf, vector=Standardizer.fit(songs, MODEL_FEATURES).vector()
    )
    shelf_stats = compute_cluster_stats(points, shelf, len(MODEL_FEATURES))
    if not shelf_stats:
        return create_small_df(
            spark, [], f"id string, {shelf} int, {LABEL} int, distance double"
        )
    model = PointBlocks(points).refine(
        np.array([s.centre for s in shelf_stats]), KMeansSettings()
    )
    assigned = points.withColumn(
        "place", model.assign("vector", [s.label for s in shelf_stats])
    )
    return assigned.select(
        "id", shelf, F.col("place.label").alias(LABEL), "place.distance"
    )


def cluster_stability(
    spark: SparkSession, input_dir: str, *, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit with ``seed`` and ``seed + 1``, and compare the labellings by adjusted Rand index."""
    points = _ReducedCatalog(spark, input_dir).points
    model_a, model_b = points.best_by_seed(k, [seed, seed + 1])
    labels = materialize(
        points.rows.select(
            "id",
            model_a.assign("vector").label.alias("label_a"),
            model_b.assign("vector").label.alias("label_b"),
        )
    )
    ari = adjusted_rand_index(build_contingency_matrix(labels, "label_a", "label_b", k))
    return labels.withColumn("adjusted_rand", F.lit(ari))


def recluster_after_updates(
    spark: SparkSession,
    input_dir: str,
    *,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the z-scores before and after ``song_updates``, and overwrite the cluster folders.

    The new clusters are numbered so that as many songs as possible keep their label.
    """

    def cluster_songs(songs: DataFrame, label: str) -> DataFrame:
        songs = materialize(songs)
        vector = Standardizer.fit(songs, MODEL_FEATURES).vector()
        model = fit_kmeans(
            to_feature_vectors(songs, vector=vector), k, KMeansSettings(seed=seed)
        )
        return materialize(songs.withColumn(label, model.assign(vector).label))

    original = read_table(spark, input_dir, "songs")
    updated = load_updated_songs(spark, input_dir)
    old_df, new_df = run_concurrently(
        spark,
        lambda: cluster_songs(get_complete_songs(original), "old_label"),
        lambda: cluster_songs(get_complete_songs(updated, *updated.columns), "fitted"),
    )
    joined = materialize(
        old_df.select("id", "old_label").join(
            new_df.select("id", "fitted"), "id", "full"
        )
    )
    label_mapping = align_cluster_labels(
        build_contingency_matrix(joined, "old_label", "fitted", k)
    )
    new_label = F.get(F.lit(label_mapping), F.col("fitted") - 1)

    output_dir = output_folder(spark, output_dir, "recluster_after_updates")
    relabelled = new_df.withColumn(LABEL, new_label).drop("fitted")
    ClusterFolders(spark, output_dir, "kmeans").write(relabelled)
    return joined.select("id", "old_label", new_label.alias("new_label"))
