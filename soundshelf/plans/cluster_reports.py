"""Jobs that profile and evaluate an existing clustering, by default the editorial shelves."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.operators.catalog import to_feature_vectors, deduplicate_by_id
from soundshelf.operators.clusters import (
    compute_cluster_stats,
    davies_bouldin_index,
    with_centre_distance,
    find_worst_overlaps,
)
from soundshelf.operators.model_selection import METRIC_SAMPLE_SIZE
from soundshelf.operators.ordering import top_n_per_group
from soundshelf.operators.pca import PrincipalComponents
from soundshelf.operators.recommend import TIE_DECIMALS
from soundshelf.operators.reports import BOX_COLUMNS
from soundshelf.operators.sampling import DEFAULT_SEED, sample_rows
from soundshelf.operators.selection import compute_group_box_plot_stats
from soundshelf.operators.silhouette import (
    STAND_INS,
    estimate_silhouette,
    compute_sample_silhouette,
)
from soundshelf.operators.standardize import Standardizer
from soundshelf.plans.inputs import load_model_songs
from soundshelf.runtime import materialize, create_small_df
from soundshelf.schema import MODEL_FEATURES, label_column
from soundshelf.sources.tables import read_table

# For each scatter plot: (column, grid cells per unit) for the x and y axes.
SCATTER_GRIDS = {
    "pca": (("pca_x", 4), ("pca_y", 4)),
    "danceability_energy": (("danceability", 64), ("energy", 64)),
    "valence_loudness": (("valence", 64), ("loudness", 1)),
}


def silhouette_widths(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    size: int = METRIC_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the silhouette width of each song in a reproducible sample, using PCA scores."""
    label = label_column(cluster_type)
    points, _ = _load_labelled_scores(spark, input_dir, label)
    widths = compute_sample_silhouette(sample_rows(points, size, seed), label)
    widths = materialize(widths.select("id", label, "width"))
    mean_width = widths.agg(F.avg("width")).first()[0]
    return widths.withColumn("mean_width", F.lit(mean_width).cast("double"))


def approx_silhouette(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    stand_ins: int = STAND_INS,
) -> DataFrame:
    """Estimate each cluster's mean silhouette over all its songs, including small clusters."""
    label = label_column(cluster_type)
    points, n_components = _load_labelled_scores(spark, input_dir, label)
    return (
        estimate_silhouette(points, label, n_components, stand_ins)
        .groupBy(label)
        .agg(F.count("*").alias("n_songs"), F.avg("width").alias("mean_width"))
    )


def davies_bouldin(
    spark: SparkSession, input_dir: str, *, cluster_type: str = "shelf"
) -> DataFrame:
    """Compute the Davies-Bouldin index over all songs, and report each cluster's worst overlap."""
    label = label_column(cluster_type)
    points, n_components = _load_labelled_scores(spark, input_dir, label)
    stats = compute_cluster_stats(points, label, n_components)
    overlaps = find_worst_overlaps(stats)
    index = davies_bouldin_index(overlaps)
    return create_small_df(
        spark,
        [
            (s.label, s.size, s.scatter, *overlap, index)
            for s, overlap in zip(stats, overlaps)
        ],
        f"{label} int, n_songs bigint, scatter double, worst_{cluster_type} int, "
        "worst_ratio double, davies_bouldin double",
    )


def cluster_exemplars(
    spark: SparkSession, input_dir: str, *, cluster_type: str = "shelf", top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` songs nearest each cluster's centroid, using z-scores."""
    label = label_column(cluster_type)
    songs = load_model_songs(spark, input_dir, label, "name", "artists")
    vector = Standardizer.fit(songs, MODEL_FEATURES).vector()
    points = to_feature_vectors(songs, label, "name", "artists", vector=vector)
    stats = compute_cluster_stats(points, label, len(MODEL_FEATURES))
    order_by = [F.round("distance", TIE_DECIMALS), "id"]
    nearest = top_n_per_group(
        with_centre_distance(points, label, stats), [label], order_by, top_n
    )
    return nearest.select(label, "rank", "id", "name", "artists", "distance")


def cluster_feature_boxplots(
    spark: SparkSession, input_dir: str, *, cluster_type: str = "shelf"
) -> DataFrame:
    """Compute the mean and exact box plot statistics of every model feature per cluster."""
    label = label_column(cluster_type)
    songs = deduplicate_by_id(
        read_table(spark, input_dir, "songs"), label, *MODEL_FEATURES
    )
    box_stats = compute_group_box_plot_stats(songs, MODEL_FEATURES, [label])
    return box_stats.select(label, "feature", "n_values", "mean", *BOX_COLUMNS)


def cluster_projection(
    spark: SparkSession, input_dir: str, *, cluster_type: str = "shelf"
) -> DataFrame:
    """Return each labelled song's coordinates in the three cluster scatter plots."""
    label = label_column(cluster_type)
    songs = load_model_songs(spark, input_dir, label)
    projected = songs.withColumns(
        PrincipalComponents.fit(songs, MODEL_FEATURES).map_position()
    )
    axis_cols = [column for plot in SCATTER_GRIDS.values() for column, _ in plot]
    return projected.filter(F.col(label).isNotNull()).select("id", label, *axis_cols)


def cluster_scatter_grid(
    spark: SparkSession, input_dir: str, *, cluster_type: str = "shelf"
) -> DataFrame:
    """Bin the cluster scatter plots into counts per grid cell, so they scale to any catalog."""

    def to_grid_cell(plot: str) -> Column:
        x, y = (
            F.floor(F.col(column) * per_unit)
            for column, per_unit in SCATTER_GRIDS[plot]
        )
        return F.struct(F.lit(plot).alias("plot"), x.alias("cell_x"), y.alias("cell_y"))

    label = label_column(cluster_type)
    return (
        cluster_projection(spark, input_dir, cluster_type=cluster_type)
        .select(label, F.inline(F.array(*map(to_grid_cell, SCATTER_GRIDS))))
        .groupBy("plot", label, "cell_x", "cell_y")
        .agg(F.count("*").alias("n_songs"))
    )


def _load_labelled_scores(
    spark: SparkSession, input_dir: str, label: str
) -> tuple[DataFrame, int]:
    """Fit PCA on all complete songs; return the labelled songs' scores and the component count."""
    songs = load_model_songs(spark, input_dir, label)
    pca = PrincipalComponents.fit(songs, MODEL_FEATURES)
    labelled = songs.filter(F.col(label).isNotNull())
    return to_feature_vectors(labelled, label, vector=pca.scores()), pca.n_kept()
