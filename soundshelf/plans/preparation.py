"""Jobs that scale features, cap outliers and report the effect of capping."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions.numeric import decade_label
from soundshelf.operators import reports
from soundshelf.operators.cleaning import (
    Cleaner,
    stack_original_and_capped,
    minmax_scale,
)
from soundshelf.operators.distributions import (
    outlier_flags,
    cumulate,
    describe,
    approx_describe,
    unpivot_features,
    value_counts,
)
from soundshelf.operators.profiling import union_with_source
from soundshelf.operators.selection import describe_columns
from soundshelf.operators.standardize import Standardizer
from soundshelf.runtime import run_concurrently, materialize, output_folder
from soundshelf.schema import (
    AUDIO_FEATURES,
    MODEL_FEATURES,
    present_columns,
    require_columns,
)
from soundshelf.sources.tables import read_table, write_table

# Maps each table with audio features to its key column.
ITEM_COLUMNS = {"songs": "id", "year_profiles": "year", "genre_profiles": "genres"}


def prepare_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the song, year and genre tables: scale the audio features to 0..1, then cap outliers.

    Each table is cleaned using its own statistics. Songs also get a decade label.
    """

    def prepare_table(name: str) -> DataFrame:
        table = read_table(spark, input_dir, name)
        cleaner = Cleaner.fit(table, AUDIO_FEATURES, name)
        cleaner.verify_unit_range(table)
        decade = (
            decade_label(F.col("year"))
            if name == "songs"
            else F.lit(None).cast("string")
        )
        item = F.col(ITEM_COLUMNS[name]).cast("string").alias("item")
        return cleaner.prepare(table).select(
            item, *AUDIO_FEATURES, decade.alias("decade")
        )

    prepared = run_concurrently(
        spark, *(partial(prepare_table, name) for name in ITEM_COLUMNS)
    )
    return union_with_source(dict(zip(ITEM_COLUMNS, prepared)))


def minmax_normalize(
    spark: SparkSession, input_dir: str, *, columns: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Min-max scale every song's features to 0..1. Missing columns are skipped."""
    songs = read_table(spark, input_dir, "songs")
    return minmax_scale(songs, columns).select("id", *present_columns(songs, columns))


def cap_outliers(
    spark: SparkSession, input_dir: str, *, columns: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Replace outliers in the raw features with the 5th or 95th percentile, without rescaling."""
    songs = read_table(spark, input_dir, "songs")
    return Cleaner.fit(songs, columns, "songs").cap(songs).select("id", *columns)


def zscore_features(
    spark: SparkSession, input_dir: str, *, columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Standardize every song's features to mean 0 and sample standard deviation 1."""
    songs = read_table(spark, input_dir, "songs")
    return Standardizer.fit(songs, columns).transform(songs).select("id", *columns)


def outlier_fences(
    spark: SparkSession, input_dir: str, *, columns: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Report each feature's exact quantiles, IQR fences and outlier counts."""
    songs = read_table(spark, input_dir, "songs")
    require_columns(songs, columns, "songs")
    stats = describe_columns(songs, columns)
    outlier_counts = Cleaner.from_figures(stats, columns).count_outliers(songs)
    output_cols = (
        "p05",
        "q1",
        "q3",
        "p95",
        "iqr",
        "lower_fence",
        "upper_fence",
        "n_low",
        "n_high",
    )
    return outlier_counts.join(stats, "feature", "left").select("feature", *output_cols)


def tempo_before_after(
    spark: SparkSession, input_dir: str, *, feature: str = "tempo"
) -> DataFrame:
    """Stack every song's scaled tempo, or another feature, before and after outlier capping."""
    songs = read_table(spark, input_dir, "songs")
    feature_stats = Cleaner.fit(songs, [feature], "songs").spreads.get(feature)
    return stack_original_and_capped(
        songs.select("id", feature), feature, feature_stats
    )


def capping_boxplot(
    spark: SparkSession, input_dir: str, *, feature: str = "tempo"
) -> DataFrame:
    """Return the box plot statistics of a scaled feature before and after outlier capping."""
    return reports.capping_box_plots(_load_capping_counts(spark, input_dir, feature))


def capping_density(
    spark: SparkSession, input_dir: str, *, feature: str = "tempo"
) -> DataFrame:
    """Return the density curves of a scaled feature before and after outlier capping."""
    return reports.capping_density_curves(
        _load_capping_counts(spark, input_dir, feature)
    )


def _load_capping_counts(
    spark: SparkSession, input_dir: str, feature: str
) -> DataFrame:
    counts = cumulate(
        value_counts(read_table(spark, input_dir, "songs"), [feature]), ["feature"]
    )
    cleaner = Cleaner.from_figures(describe(counts, ["feature"]), [feature])
    return reports.capping_counts(counts, cleaner, feature)


def approx_cap_outliers(
    spark: SparkSession,
    input_dir: str,
    *,
    rank_error: float = 0.001,
    output_dir: str | None = None
) -> DataFrame:
    """Cap outliers using approximate quantiles, which requires scans but no shuffle of the values.

    Writes all songs to ``capped_songs``, and returns each feature's approximate quantiles, outlier
    counts and mean after capping.
    """
    songs = read_table(spark, input_dir, "songs")
    stats = materialize(approx_describe(songs, AUDIO_FEATURES, rank_error=rank_error))
    capped = Cleaner.from_figures(stats, AUDIO_FEATURES).cap(songs)
    write_table(
        capped, output_folder(spark, output_dir, "approx_cap_outliers"), "capped_songs"
    )

    is_low, is_high = outlier_flags(
        F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    )
    value = (
        F.when(is_low, F.col("p05"))
        .when(is_high, F.col("p95"))
        .otherwise(F.col("value"))
    )
    return (
        unpivot_features(songs, AUDIO_FEATURES)
        .join(F.broadcast(stats), "feature")
        .groupBy("feature")
        .agg(
            *(
                F.first(name).alias(name)
                for name in ("n_values", "p05", "q1", "q3", "p95")
            ),
            F.count_if(is_low).alias("n_low"),
            F.count_if(is_high).alias("n_high"),
            F.avg(value).alias("capped_mean"),
        )
    )
