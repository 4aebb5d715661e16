"""Jobs that evaluate recommendations, mostly by Precision@K within a popularity tolerance."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions.numeric import is_within_tolerance
from soundshelf.functions.vectors import feature_vector, squared_distance
from soundshelf.kernels.search import NeighbourConfig
from soundshelf.operators import precision, recommend
from soundshelf.operators.catalog import (
    to_feature_vectors,
    filter_complete_rows,
    deduplicate_by_id,
)
from soundshelf.operators.joins import join_figures, filter_by_keys, skew_join
from soundshelf.operators.neighbours import nearest_neighbours, explode_neighbours
from soundshelf.operators.precision import TOLERANCE_PERCENT
from soundshelf.operators.ranks import compute_neighbour_ranks
from soundshelf.operators.recommend import TIE_DECIMALS, TOP_N
from soundshelf.operators.sampling import DEFAULT_SEED, sample_rows
from soundshelf.operators.standardize import Standardizer
from soundshelf.plans.inputs import load_model_songs, filter_requested_songs
from soundshelf.runtime import (
    run_concurrently,
    materialize,
    materialize_with_count,
    output_folder,
)
from soundshelf.schema import (
    DISPLAY_COLUMNS,
    MODEL_FEATURES,
    label_column,
    require_columns,
)
from soundshelf.sources.tables import read_table, write_table


def evaluate_random_song(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    n_seeds: int = 1,
    seed: int = DEFAULT_SEED,
    top_n: int = TOP_N,
    percent: float = TOLERANCE_PERCENT,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample ``n_seeds`` random songs and score their in-cluster recommendations.

    Songs in singleton clusters are excluded. The sample is written to ``drawn_songs``.
    """
    label = label_column(cluster_type)
    detail_cols = ("name", "artists", "popularity")
    songs = filter_complete_rows(
        read_table(spark, input_dir, "songs"), label, *detail_cols
    )
    members = songs.select("id", label)
    multi_song_clusters = (
        members.groupBy(label)
        .agg((F.min("id") < F.max("id")).alias("shared"))
        .filter("shared")
    )
    eligible = members.filter(
        F.col(label).isin(recommend.get_distinct_labels(multi_song_clusters, label))
    )
    eligible_ids, n_eligible = materialize_with_count(eligible.select("id").distinct())
    sampled = filter_by_keys(
        songs, sample_rows(eligible_ids, n_seeds, seed, n_eligible)
    )
    output_dir = output_folder(spark, output_dir, "evaluate_random_song")
    write_table(sampled.select("id", *detail_cols), output_dir, "drawn_songs")

    recs = explode_neighbours(
        recommend.recommend_within_cluster(sampled, songs, label, top_n, detail_cols),
        F.col("popularity").alias("seed_popularity"),
        precision.neighbour_precision(percent).alias("precision_at_k"),
    )
    return recs.select(
        "seed_id", "seed_popularity", "rank", "id", *detail_cols, "precision_at_k"
    )


def evaluate_random_seeds(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    top_n: int = TOP_N,
    percent: float = TOLERANCE_PERCENT,
) -> DataFrame:
    """Generate and score in-cluster recommendations for every possible seed song."""
    label = label_column(cluster_type)
    required_cols = [*DISPLAY_COLUMNS, label, *MODEL_FEATURES]
    require_columns(read_table(spark, input_dir, "songs"), required_cols, "songs")
    songs = load_model_songs(spark, input_dir, label)
    return recommend.recommend_within_cluster(
        songs, songs, label, top_n, show=["popularity"]
    ).select(
        F.col("id").alias("seed_id"),
        label,
        F.col("popularity").alias("seed_popularity"),
        F.col("neighbours.id").alias("recommended"),
        precision.neighbour_precision(percent).alias("precision_at_k"),
    )


def evaluate_against_picks(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    top_n: int = TOP_N,
) -> DataFrame:
    """Evaluate the in-cluster recommender against the user-curated lists in ``pick_lists``.

    A list's targets are its picks with complete features, excluding the input song. Targets are
    counted overall, within the input song's cluster, and among its ``top_n`` in-cluster neighbours.
    ``best_rank`` is the rank of the nearest target among all songs in the cluster.
    """
    label = label_column(cluster_type)
    points = to_feature_vectors(load_model_songs(spark, input_dir, label), label)
    seeds = points.dropna(subset=[label]).toDF("seed_id", label, "seed_vector")
    picked_ids = F.array_except(F.array_compact("picks.id"), F.array("input_song_id"))
    lists = _read_pick_lists(spark, input_dir).select(
        "list_id", "input_song_id", picked_ids
    )
    lists = materialize(lists.toDF("list_id", "seed_id", "picked"))
    lists = materialize(skew_join(lists, seeds, "seed_id", spread_by="list_id"))

    def count_hits() -> DataFrame:
        queries = materialize(
            lists.select(seeds.columns).distinct().toDF(*points.columns)
        )
        recs = nearest_neighbours(queries, points, NeighbourConfig(top_n), label)
        recs = recs.selectExpr("id AS seed_id", "neighbours.id AS recommended")
        n_hits = (
            F.size(F.array_intersect("picked", "recommended"))
            .cast("long")
            .alias("n_hits")
        )
        joined = skew_join(
            lists.drop("seed_vector"), recs, "seed_id", spread_by="list_id"
        )
        return materialize(joined.select("list_id", n_hits))

    hit_counts, target_stats = run_concurrently(
        spark, count_hits, partial(_compute_target_stats, lists, points, label)
    )
    return (
        hit_counts.join(target_stats, "list_id", "left")
        .select("list_id", "n_targets", "n_in_cluster", "n_hits", "best_rank")
        .withColumn("recall_at_k", F.col("n_hits") / F.col("n_targets"))
        .fillna(0, ["n_targets", "n_in_cluster", "n_hits"])
    )


def _compute_target_stats(lists: DataFrame, points: DataFrame, label: str) -> DataFrame:
    """Compute ``n_targets``, ``n_in_cluster`` and ``best_rank`` for each list.

    Only the nearest target of each list is ranked.
    """
    picks = lists.withColumn("target_id", F.explode("picked")).drop("picked")
    target_points = points.toDF("target_id", "target_label", "target_vector")
    in_cluster = F.col("target_label") == F.col(label)
    distance = F.sqrt(squared_distance(F.col("seed_vector"), F.col("target_vector")))
    target = F.struct(distance.alias("distance"), "target_id", "target_vector")
    counts = materialize(
        skew_join(picks, target_points, "target_id", spread_by="list_id")
        .groupBy("list_id", "seed_id", label, "seed_vector")
        .agg(
            F.count("*").alias("n_targets"),
            F.count_if(in_cluster).alias("n_in_cluster"),
            F.min(F.when(in_cluster, target)).alias("nearest"),
        )
        .select("*", "nearest.*")
    )
    pairs = counts.select("seed_id", label, "seed_vector", "target_id", "target_vector")
    ranks = compute_neighbour_ranks(pairs.dropna().distinct(), points, label)
    counts = counts.select(
        "list_id", "seed_id", "target_id", "n_targets", "n_in_cluster"
    )
    ranked = skew_join(counts, ranks, ["seed_id", "target_id"], "list_id", "left")
    return materialize(ranked.withColumnRenamed("rank", "best_rank"))


def precision_at_k(
    spark: SparkSession, input_dir: str, *, percent: float = TOLERANCE_PERCENT
) -> DataFrame:
    """Compute popularity-based Precision@K for each pick list, matching picks to songs by id."""
    songs = deduplicate_by_id(read_table(spark, input_dir, "songs"), "popularity")
    pick_ids = F.transform(
        "picks", lambda pick: F.struct(pick["id"].alias("id"))
    ).alias("picks")
    lists = _read_pick_lists(spark, input_dir).select(
        "list_id", "input_song_id", pick_ids
    )
    return precision.score_by_id(materialize(lists), songs, percent)


def precision_at_k_by_name(
    spark: SparkSession, input_dir: str, *, percent: float = TOLERANCE_PERCENT
) -> DataFrame:
    """Compute Precision@K for each pick list over all catalog songs matching a picked title."""
    songs = materialize(
        deduplicate_by_id(read_table(spark, input_dir, "songs"), "name", "popularity")
    )
    lists = _read_pick_lists(spark, input_dir).select(
        "list_id",
        F.col("input_song_id").alias("id"),
        F.col("picks.name").alias("names"),
    )
    enriched_lists = skew_join(
        lists, songs.select("id", "popularity"), "id", "list_id", "left"
    )
    enriched_lists = materialize(
        enriched_lists.select("list_id", "popularity", "names")
    )
    return precision.score_by_name(enriched_lists, songs, percent).drop("relevant")


def precision_by_cluster(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    top_n: int = TOP_N,
    percent: float = TOLERANCE_PERCENT,
) -> DataFrame:
    """Evaluate the in-cluster recommender on every song and aggregate precision by cluster."""
    label = label_column(cluster_type)
    songs = load_model_songs(spark, input_dir, label)
    return (
        recommend.recommend_within_cluster(
            songs, songs, label, top_n, show=["popularity"]
        )
        .withColumn("precision", precision.neighbour_precision(percent))
        .groupBy(label)
        .agg(
            F.count("*").alias("n_seeds"),
            F.avg("precision").alias("mean_precision"),
            F.count_if(F.col("precision") == 0).alias("n_zero"),
            F.count_if(F.col("precision") == 1).alias("n_perfect"),
        )
    )


def precision_grid(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    lengths: Sequence[int] = (1, 5, 10, 20),
    percents: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Compute in-cluster precision for each combination of list length and popularity tolerance.

    The neighbour search runs once, for the longest list, since shorter lists are prefixes of it.
    """

    def build_metrics(top_n: int, percent: int) -> Column:
        is_hit = (F.col("pos") < top_n) & is_within_tolerance(
            F.col("col"), F.col("popularity"), percent
        )
        hit_weight = F.when(is_hit, 1 / F.least("length", F.lit(top_n))).otherwise(0)
        n_seeds = F.count_if(F.coalesce("pos", F.lit(0)) == 0)
        return F.struct(
            F.lit(top_n).alias("top_n"),
            F.lit(percent).alias("threshold_percent"),
            n_seeds.alias("n_seeds"),
            F.try_divide(F.sum(hit_weight), n_seeds).alias("mean_precision"),
        )

    label = label_column(cluster_type)
    songs = load_model_songs(spark, input_dir, label)
    return (
        recommend.recommend_within_cluster(
            songs, songs, label, max(lengths), show=["popularity"]
        )
        .withColumn("length", F.size("neighbours"))
        .select("popularity", "length", F.posexplode_outer("neighbours.popularity"))
        .agg(
            F.array(
                *(build_metrics(*params) for params in product(lengths, percents))
            ).alias("grid")
        )
        .select(F.inline("grid"))
    )


def precision_by_feature_set(
    spark: SparkSession,
    input_dir: str,
    *,
    top_n: int = TOP_N,
    percent: float = TOLERANCE_PERCENT,
) -> DataFrame:
    """Compare recommenders with and without standardization, and with and without popularity.

    Popularity also defines relevance, so using it as a feature inflates the score (target leakage).
    """
    songs = load_model_songs(spark, input_dir)
    seeds = filter_requested_songs(spark, input_dir, songs)
    standardizer = Standardizer.fit(songs, MODEL_FEATURES)

    def evaluate(standardized: bool, with_popularity: bool) -> DataFrame:
        features = [
            name for name in MODEL_FEATURES if with_popularity or name != "popularity"
        ]
        vector = (
            standardizer.vector(features) if standardized else feature_vector(features)
        )
        recs = nearest_neighbours(
            to_feature_vectors(seeds, "popularity", vector=vector),
            to_feature_vectors(songs, "popularity", vector=vector),
            NeighbourConfig(top_n, TIE_DECIMALS),
        )
        return recs.agg(
            F.lit(standardized).alias("standardized"),
            F.lit(with_popularity).alias("with_popularity"),
            F.count("*").alias("n_seeds"),
            F.avg(precision.neighbour_precision(percent)).alias("mean_precision"),
        )

    variants = (partial(evaluate, *flags) for flags in product((False, True), repeat=2))
    return reduce(DataFrame.union, run_concurrently(spark, *variants))


def chance_precision(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    percent: float = TOLERANCE_PERCENT,
) -> DataFrame:
    """Compute the baseline precision expected from random picks within each song's cluster."""
    label = label_column(cluster_type)
    songs = deduplicate_by_id(
        read_table(spark, input_dir, "songs"), label, "popularity"
    )
    songs = materialize(songs.dropna(subset=[label, "popularity"]))
    candidate_counts = precision.count_relevant_candidates(songs, label, percent)
    baseline = F.coalesce(F.try_divide("n_relevant", "n_candidates"), F.lit(0.0))
    joined = join_figures(
        songs, candidate_counts, [label, "popularity"], spread_by="id"
    )
    return joined.select("id", "n_candidates", "n_relevant", baseline.alias("chance"))


def cluster_search_recall(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    top_n: int = TOP_N,
) -> DataFrame:
    """Measure the recall of in-cluster search against a full-catalog search.

    Only the full-catalog search is needed: a global nearest neighbour is also an in-cluster nearest
    neighbour if and only if it belongs to the seed's cluster.
    """
    label = label_column(cluster_type)
    songs = load_model_songs(spark, input_dir, label)
    in_cluster_neighbours = F.filter("neighbours", lambda x: x[label] == F.col(label))
    return (
        recommend.recommend_from_catalog(songs, songs, top_n, show=[label])
        .filter(F.col(label).isNotNull())
        .groupBy(label)
        .agg(
            F.count("*").alias("n_seeds"),
            F.sum(F.size("neighbours")).alias("n_wanted"),
            F.sum(F.size(in_cluster_neighbours)).alias("n_found"),
        )
        .withColumn("recall", F.try_divide("n_found", "n_wanted"))
    )


def recommendation_exposure(
    spark: SparkSession, input_dir: str, *, top_n: int = TOP_N
) -> DataFrame:
    """Count recommendations and never-recommended songs for each artist credit."""
    songs = load_model_songs(spark, input_dir, "artists")
    recs = recommend.recommend_from_catalog(songs, songs, top_n)
    rec_counts = (
        recs.select(F.explode("neighbours.id").alias("id")).groupBy("id").count()
    )
    return (
        songs.select("id", "artists")
        .join(rec_counts, "id", "left")
        .fillna(0, ["count"])
        .groupBy("artists")
        .agg(
            F.count("*").alias("n_songs"),
            F.count_if(F.col("count") == 0).alias("n_never_recommended"),
            F.sum("count").alias("n_recommendations"),
            F.max("count").alias("max_per_song"),
        )
    )


def _read_pick_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "pick_lists").dropDuplicates(["list_id"])
