"""Build the datasets for the exploration charts from already loaded or cleaned tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.functions.numeric import decade_label, decade_start
from soundshelf.operators.cleaning import Cleaner, stack_original_and_capped
from soundshelf.operators.density import estimate_density_curves
from soundshelf.operators.distributions import compute_box_plot_stats, unpivot_features
from soundshelf.operators.ordering import top_n
from soundshelf.schema import GENRE_FEATURES, TREND_FEATURES

BOX_COLUMNS = ("lower_whisker", "q1", "median", "q3", "upper_whisker", "n_outliers")
TOP_GENRES = 10


def count_per_decade(songs: DataFrame) -> DataFrame:
    """Count songs per ``decade``. Songs without a year are counted under a null decade."""
    counts = songs.groupBy(decade_start(F.col("year")).alias("start")).count()
    decade = decade_label(F.col("start"))
    return counts.select(decade.alias("decade"), F.col("count").alias("n_songs"))


def yearly_trends(years: DataFrame) -> DataFrame:
    """Unpivot the trend features into ``year``, ``feature`` and ``value``."""
    return unpivot_features(years, TREND_FEATURES, keep=["year"])


def top_genres(genres: DataFrame, n: int = TOP_GENRES) -> DataFrame:
    """Return bar chart data for the ``n`` most popular genres. Missing popularity sorts last."""
    popularity = F.nanvl("popularity", F.lit(None))
    top = top_n(genres, [popularity.desc_nulls_last(), "genres"], n)
    return unpivot_features(top, GENRE_FEATURES, keep=["rank", "genres", "popularity"])


def capping_counts(counts: DataFrame, cleaner: Cleaner, feature: str) -> DataFrame:
    """Convert a feature's raw value counts to scaled ones before and after capping, by ``type``."""
    feature_counts = counts.filter(F.col("feature") == feature).select(
        F.col("value").alias("raw"), "n"
    )
    stages = stack_original_and_capped(
        feature_counts, "raw", cleaner.spreads.get(feature)
    )
    return (
        stages.dropna(subset=["value"])
        .groupBy("type", "value")
        .agg(F.sum("n").alias("n"))
    )


def capping_box_plots(stage_counts: DataFrame) -> DataFrame:
    """Compute box plot statistics for both stages of :func:`capping_counts`."""
    return compute_box_plot_stats(stage_counts, ["type"]).select(
        "type", "n_values", *BOX_COLUMNS
    )


def capping_density_curves(stage_counts: DataFrame) -> DataFrame:
    """Estimate density curves for both stages of :func:`capping_counts` on a shared [0, 1] grid."""
    return estimate_density_curves(stage_counts, "type", span=(0.0, 1.0))
