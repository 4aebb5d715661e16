"""Generate recommendations for requests, by id within a cluster or by title across the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.functions.numeric import all_finite
from soundshelf.kernels.search import NeighbourConfig
from soundshelf.operators.catalog import to_feature_vectors, filter_complete_rows
from soundshelf.operators.catalog_index import CatalogIndex
from soundshelf.operators.clusters import MAX_CLUSTERS
from soundshelf.operators.joins import (
    many_to_many_join,
    filter_by_keys,
    measured_join,
    split_by_bloom_filter,
    skew_join,
)
from soundshelf.operators.neighbours import nearest_neighbours, explode_neighbours
from soundshelf.runtime import collect_bounded, materialize
from soundshelf.schema import COMPARISONS, MODEL_FEATURES
from soundshelf.sources.cluster_folders import ClusterFiles, ClusterFolders

TOP_N = 5
# Standardized distances inherit rounding error from the means and standard deviations, so ties are
# detected at this precision.
TIE_DECIMALS = 9


def requested_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null requested song ids as ``id``."""
    return requests.select(F.col("song_id").alias("id")).dropna().distinct()


def requested_names(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null requested song names as ``name``."""
    return requests.select(F.col("song_name").alias("name")).dropna().distinct()


def get_distinct_labels(songs: DataFrame, label: str) -> list[int]:
    """Return the distinct non-null cluster labels in ascending order."""
    distinct_labels = songs.select(label).dropna().distinct()
    return sorted(
        value for (value,) in collect_bounded(distinct_labels, MAX_CLUSTERS, "clusters")
    )


def recommend_within_cluster(
    seeds: DataFrame,
    songs: DataFrame,
    label: str,
    top_n: int = TOP_N,
    show: Sequence[str] = (),
) -> DataFrame:
    """Find each seed's nearest songs within its cluster, using unscaled features.

    The output includes the ``show`` columns. The seeds' labels are pushed down as a scan filter, so
    only their clusters are read from ``songs``.
    """
    queries = candidates = to_feature_vectors(seeds, label, *show)
    if seeds is not songs:
        cluster_songs = songs.filter(
            F.col(label).isin(get_distinct_labels(seeds, label))
        )
        candidates = to_feature_vectors(cluster_songs, label, *show)
    return nearest_neighbours(queries, candidates, NeighbourConfig(top_n), within=label)


def recommend_from_catalog(
    seeds: DataFrame, songs: DataFrame, top_n: int = TOP_N, show: Sequence[str] = ()
) -> DataFrame:
    """Find each seed's nearest songs across the catalog, using unscaled features.

    The output includes the ``show`` columns.
    """
    candidates = to_feature_vectors(songs, *show)
    queries = candidates if seeds is songs else to_feature_vectors(seeds, *show)
    return nearest_neighbours(queries, candidates, NeighbourConfig(top_n))


def recommend_by_title(
    names: DataFrame,
    songs: DataFrame,
    top_n: int = TOP_N,
    show: Sequence[str] = ("name",),
) -> DataFrame:
    """Run :func:`recommend_from_catalog` for every song whose title is in ``names``."""
    return recommend_from_catalog(filter_by_keys(songs, names), songs, top_n, show)


def with_details(
    recommendations: DataFrame, songs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join the songs' ``columns`` onto each neighbour, keeping text columns out of the search."""
    seed = F.struct(*recommendations.drop("neighbours").columns).alias("seed")
    exploded = materialize(recommendations).select(seed, F.inline_outer("neighbours"))
    details = filter_by_keys(songs.select("id", *columns), exploded.select("id"))
    enriched = measured_join(exploded, details, "id", spread_by="seed.id", how="left")
    neighbour = F.when(
        F.col("id").isNotNull(), F.struct(*exploded.drop("seed").columns, *columns)
    )
    sorted_neighbours = F.sort_array(F.collect_list(neighbour)).alias("neighbours")
    return (
        enriched.groupBy("seed").agg(sorted_neighbours).select("seed.*", "neighbours")
    )


def explode_neighbours_with_details(
    recommendations: DataFrame, songs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Run :func:`explode_neighbours` and join ``columns`` from ``songs``, which is unique by id."""
    exploded = materialize(explode_neighbours(recommendations))
    details = split_by_bloom_filter(
        songs.select("id", *columns), exploded.select("id")
    )[0]
    return skew_join(exploded, details, "id", spread_by="seed_id")


def by_id(
    ids: DataFrame,
    songs: DataFrame,
    label: str,
    top_n: int = TOP_N,
    show: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Recommend songs for distinct ``ids`` from the raw catalog.

    The catalog is not shuffled when there are few ids.

    Returns:
        The output of :func:`recommend_within_cluster`, and each id's ``status``: ``ok``, or the
        reason it has no recommendations (``unknown``, ``incomplete`` or ``no_cluster``).
    """
    candidates = filter_complete_rows(songs, label, *show)
    requested = filter_by_keys(songs.select(candidates.columns), ids)
    recommendations = recommend_within_cluster(
        requested.filter(all_finite(MODEL_FEATURES)), candidates, label, top_n, show
    )
    return recommendations, _join_statuses(ids, requested, _seed_status(label))


def recommend_by_id_indexed(
    ids: DataFrame, index: CatalogIndex, label: str, top_n: int = TOP_N
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`by_id`, but read only the seeds' row groups and nearby cells."""
    requested = index.with_ids(ids)
    seeds = to_feature_vectors(filter_complete_rows(requested, label), label)
    recommendations = index.nearest(seeds, NeighbourConfig(top_n), label)
    return recommendations, _join_statuses(ids, requested, _seed_status(label))


def recommend_by_title_indexed(
    names: DataFrame, index: CatalogIndex, top_n: int = TOP_N
) -> DataFrame:
    """Like :func:`recommend_by_title`, but read only the seeds' row groups and nearby cells."""
    seeds = to_feature_vectors(index.with_names(names), "name")
    return index.nearest(seeds, NeighbourConfig(top_n))


def recommend_from_stored_clusters(
    ids: DataFrame,
    songs: DataFrame,
    store: ClusterFolders | ClusterFiles,
    top_n: int = TOP_N,
    show: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`by_id`, but use ``songs`` only to look up each seed's cluster and features.

    Candidates are read only from the stored folders for those clusters. A seed with no cluster, or
    whose cluster has no folder, gets the status ``no_cluster_file``.
    """
    label = store.label
    requested = filter_by_keys(
        songs.select(filter_complete_rows(songs, label, *show).columns), ids
    )
    is_stored = F.coalesce(F.col(label).isin(store.labels()), F.lit(False))
    seeds = requested.filter(is_stored & all_finite(MODEL_FEATURES))
    labels = get_distinct_labels(seeds, label)
    candidates = (
        filter_complete_rows(store.read(labels), label, *show) if labels else seeds
    )
    status = (
        F.when(~is_stored, "no_cluster_file")
        .when(~all_finite(MODEL_FEATURES), "incomplete")
        .otherwise("ok")
    )
    return recommend_within_cluster(
        seeds, candidates, label, top_n, show
    ), _join_statuses(ids, requested, status)


def _seed_status(label: str) -> Column:
    return (
        F.when(~all_finite(MODEL_FEATURES), "incomplete")
        .when(F.col(label).isNull(), "no_cluster")
        .otherwise("ok")
    )


def _join_statuses(ids: DataFrame, requested: DataFrame, status: Column) -> DataFrame:
    statuses = requested.select("id", status.alias("status"))
    return ids.join(statuses, "id", "left").fillna("unknown", ["status"])


def get_selections(requests: DataFrame) -> DataFrame:
    """Collect the distinct valid ``comparisons`` requested for each ``song_name``."""
    valid_requests = requests.filter(
        F.col("song_name").isNotNull() & F.col("comparison").isin(*COMPARISONS)
    )
    return valid_requests.groupBy("song_name").agg(
        F.collect_set("comparison").alias("comparisons")
    )


def comparison_titles(selections: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return the titles to plot: ``song_name``, ``comparison``, ``category`` and ``name``.

    Each plot shows the selected title and every title recommended for it. Selections with fewer
    than two points have nothing to compare and are dropped.

    Args:
        selections: Output of :func:`get_selections`.
        recommendations: Output of :func:`recommend_by_title` for at least the selected names.
    """

    def tag_title(name: Column, category: str) -> Column:
        return F.struct(name.alias("name"), F.lit(category).alias("category"))

    recommended = F.transform(
        F.array_compact("neighbours.name"), lambda n: tag_title(n, "Recommended")
    )
    exploded = recommendations.select(
        F.col("name").alias("song_name"),
        F.array_append(recommended, tag_title(F.col("name"), "Selected Song")).alias(
            "titles"
        ),
    ).select("song_name", F.size("titles").alias("n_titles"), F.inline("titles"))
    # Every title matches a song, so two occurrences in total guarantee two points.
    titles = (
        exploded.groupBy("song_name", "category", "name")
        .agg(F.sum("n_titles").alias("n_titles"))
        .filter("n_titles >= 2")
    )
    return skew_join(
        materialize(titles), selections, "song_name", spread_by="name"
    ).select(
        "song_name", F.explode("comparisons").alias("comparison"), "category", "name"
    )


def plotted_points(titles: DataFrame, songs: DataFrame) -> DataFrame:
    """Look up plot coordinates for the songs matching :func:`comparison_titles`.

    Returns ``comparison``, ``name``, ``id``, ``x`` and ``y``, with one row per song and comparison
    regardless of how many plots include it.
    """

    def get_coordinate(axis: int) -> Column:
        comparison = F.col("comparison")
        cases = (
            F.when(comparison == key, F.col(pair[axis]))
            for key, pair in COMPARISONS.items()
        )
        return F.coalesce(*cases)

    columns = dict.fromkeys(column for pair in COMPARISONS.values() for column in pair)
    plot_titles = materialize(titles.select("name", "comparison").distinct())
    # The join drops Bloom filter false positives, which avoids the extra shuffle of a semi-join.
    candidates = split_by_bloom_filter(
        songs.select("name", "id", *columns), plot_titles.select("name")
    )[0]
    return measured_join(
        materialize(candidates.distinct()), plot_titles, "name", spread_by="id"
    ).select(
        "comparison",
        "name",
        "id",
        get_coordinate(0).alias("x"),
        get_coordinate(1).alias("y"),
    )


def comparison_points(titles: DataFrame, points: DataFrame) -> DataFrame:
    """Join each of the :func:`plotted_points` to every selection whose plot includes it."""
    joined = many_to_many_join(
        materialize(points), titles, ["comparison", "name"], spread_by="id"
    )
    return joined.select("song_name", "comparison", "category", "id", "name", "x", "y")
