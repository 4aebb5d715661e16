"""Jobs that profile the catalog: columns, distributions, correlations and trends."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions.numeric import decade_label, decade_start
from soundshelf.operators import reports
from soundshelf.operators.catalog import incomplete_songs
from soundshelf.operators.cleaning import Cleaner
from soundshelf.operators.correlation import (
    correlate,
    correlation_table,
    top_correlated_features,
)
from soundshelf.operators.density import estimate_density_curves
from soundshelf.operators.distributions import (
    QUANTILES,
    approx_describe,
    unpivot_features,
    value_counts,
)
from soundshelf.operators.profiling import (
    profile_columns,
    compute_numeric_stats,
    union_with_source,
    summarize,
)
from soundshelf.plans.preparation import ITEM_COLUMNS
from soundshelf.runtime import run_concurrently, materialize, output_folder
from soundshelf.schema import (
    AUDIO_FEATURES,
    CORRELATED_FEATURES,
    GENRE_FEATURES,
    TRACK_FEATURES,
    TREND_FEATURES,
    require_columns,
)
from soundshelf.sources.tables import repartition_if_small, read_table, write_table


def explore_catalog(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration reports and rank the features by correlation with popularity.

    Quantiles are computed once and reused for the summaries, the cleaning of all three tables and
    the tempo charts. Each report is a table in ``output_dir``, named after its standalone job.
    """
    output_dir = output_folder(spark, output_dir, "explore_catalog")
    tables = _read_audio_tables(spark, input_dir)
    for name, table in tables.items():
        require_columns(table, AUDIO_FEATURES, name)
    stats = compute_numeric_stats(tables)
    cleaners = {
        name: Cleaner.from_figures(
            stats.filter(F.col("source") == name), AUDIO_FEATURES
        )
        for name in tables
    }
    years, genres = (
        cleaners[n].prepare(tables[n]) for n in ("year_profiles", "genre_profiles")
    )
    tempo_counts = value_counts(tables["songs"], ["tempo"])
    capping_counts = materialize(
        reports.capping_counts(tempo_counts, cleaners["songs"], "tempo")
    )
    builders = {
        "correlation_matrix": lambda: _compute_correlations(
            tables["songs"], cleaners["songs"]
        ),
        "capping_density": lambda: reports.capping_density_curves(capping_counts),
        "capping_boxplot": lambda: reports.capping_box_plots(capping_counts),
        "table_profile": lambda: _profile_tables(tables),
        "summary_stats": lambda: summarize(tables, stats),
        "count_by_decade": lambda: reports.count_per_decade(tables["songs"]),
        "feature_trends": lambda: reports.yearly_trends(years),
        "top_genre_features": lambda: reports.top_genres(genres),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(builders[name](), output_dir, name)

    correlations, *_ = run_concurrently(
        spark, *(partial(write_report, name) for name in builders)
    )
    return top_correlated_features(correlations, "popularity", len(CORRELATED_FEATURES))


def table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the columns of the song, year and genre tables, including missing-value counts."""
    return _profile_tables(_read_audio_tables(spark, input_dir))


def summary_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact six-number summary of every numeric column in the three audio tables."""
    tables = _read_audio_tables(spark, input_dir)
    return summarize(tables, compute_numeric_stats(tables))


def songs_missing_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the songs excluded from clustering and recommendation, with their missing features."""
    return incomplete_songs(read_table(spark, input_dir, "songs"))


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the Pearson correlations of the cleaned features and popularity, in long format."""
    songs = read_table(spark, input_dir, "songs")
    return _compute_correlations(songs, Cleaner.fit(songs, AUDIO_FEATURES, "songs"))


def popularity_correlations_by_decade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate the raw features with popularity per decade to reduce the effect of song age."""
    pairs = [(feature, "popularity") for feature in TRACK_FEATURES]
    return correlate(
        _read_songs_with_decade(spark, input_dir), pairs, by=["start"]
    ).select(
        decade_label(F.col("start")).alias("decade"),
        F.col("var1").alias("feature"),
        "n_rows",
        "correlation",
    )


def count_by_decade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count songs per decade."""
    return reports.count_per_decade(read_table(spark, input_dir, "songs"))


def feature_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the yearly trends of six cleaned audio features."""
    years = read_table(spark, input_dir, "year_profiles")
    return reports.yearly_trends(
        Cleaner.fit(years, TREND_FEATURES, "year_profiles").prepare(years)
    )


def top_genre_features(
    spark: SparkSession, input_dir: str, *, top_n: int = reports.TOP_GENRES
) -> DataFrame:
    """Return four cleaned audio features for the most popular genres."""
    genres = read_table(spark, input_dir, "genre_profiles")
    cleaner = Cleaner.fit(genres, GENRE_FEATURES, "genre_profiles")
    return reports.top_genres(cleaner.prepare(genres), top_n)


def yearly_means_against_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the catalog's yearly feature means with the supplied ``year_profiles``."""
    songs, profiles = (
        unpivot_features(
            read_table(spark, input_dir, name), AUDIO_FEATURES, keep=["year"]
        )
        for name in ("songs", "year_profiles")
    )
    means = (
        songs.filter(F.col("year").isNotNull())
        .groupBy("year", "feature")
        .agg(F.count("value").alias("n_values"), F.avg("value").alias("song_mean"))
    )
    return (
        means.join(profiles, ["year", "feature"], "full")
        .fillna(0, ["n_values"])
        .withColumnRenamed("value", "profile_value")
        .withColumn("difference", F.col("song_mean") - F.col("profile_value"))
    )


def approx_quantiles(
    spark: SparkSession, input_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate five percentiles of every audio feature per decade, in one pass with sketches."""
    songs = _read_songs_with_decade(spark, input_dir)
    estimates = [
        F.struct(
            F.lit(round(100 * probability)).alias("percent"),
            F.col(name).alias("estimate"),
        )
        for name, probability in QUANTILES.items()
    ]
    return (
        approx_describe(songs, AUDIO_FEATURES, ["start"], rank_error)
        .select(
            "*",
            decade_label(F.col("start")).alias("decade"),
            F.inline(F.array(*estimates)),
        )
        .select("decade", "feature", "percent", "n_values", "estimate")
    )


def approx_feature_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute binned density estimates of all audio features, accurate enough for plotting."""
    counts = value_counts(read_table(spark, input_dir, "songs"), AUDIO_FEATURES)
    return estimate_density_curves(counts, "feature", binned=True).drop("bandwidth")


def _read_audio_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, input_dir, name) for name in ITEM_COLUMNS}


def _profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return union_with_source(
        {name: profile_columns(table) for name, table in tables.items()}
    )


def _compute_correlations(songs: DataFrame, cleaner: Cleaner) -> DataFrame:
    columns = [*CORRELATED_FEATURES, "popularity"]
    return correlation_table(
        cleaner.prepare(repartition_if_small(songs.select(*columns))), columns
    )


def _read_songs_with_decade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read songs with a non-null year and add the first year of the decade as ``start``."""
    songs = read_table(spark, input_dir, "songs").filter(F.col("year").isNotNull())
    return songs.withColumn("start", decade_start(F.col("year")))
