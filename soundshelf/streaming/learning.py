"""Streaming k-means job that incrementally updates cluster centres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions.numeric import all_finite
from soundshelf.operators.catalog import get_complete_songs
from soundshelf.operators.kmeans import DEFAULT_K, KMeansSettings
from soundshelf.operators.point_summary import (
    SUMMARY_SCHEMA,
    SUMMARY_SIZE,
    summarize_points,
    fit_summary_centres,
)
from soundshelf.operators.sampling import DEFAULT_SEED
from soundshelf.operators.standardize import Standardizer
from soundshelf.runtime import output_folder, create_small_df
from soundshelf.schema import MODEL_FEATURES
from soundshelf.sources.snapshots import SnapshotTable
from soundshelf.sources.tables import read_table
from soundshelf.streaming.runner import BatchTable, read_song_updates, for_each_batch

_CENTRES = "cluster_kmeans int, feature string, coordinate double, n_points bigint"


def stream_kmeans(
    spark: SparkSession,
    input_dir: str,
    *,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    summary_size: int = SUMMARY_SIZE,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fit ``k`` centres in a single pass over incoming songs and return the latest centres.

    Songs are z-scored using the catalog's saved ``statistics``. Each batch is merged into a
    weighted ``summary`` of all songs seen so far, and that batch's ``centres`` are fitted to it.
    The summary has ``summary_size`` points or 20 per cluster, whichever is greater. A larger
    summary is slower but more accurate.
    """
    output_dir = output_folder(spark, output_dir, "stream_kmeans")
    summaries = BatchTable(spark, f"{output_dir}/summary", SUMMARY_SCHEMA)
    centres = BatchTable(spark, f"{output_dir}/centres", _CENTRES)

    def compute_stats() -> DataFrame:
        songs = get_complete_songs(read_table(spark, input_dir, "songs"))
        return Standardizer.fit(songs, MODEL_FEATURES).table(spark).coalesce(1)

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.union(summaries.read_batch(batch_id - 1))
        summary = summarize_points(combined_df, max(summary_size, 20 * k))
        n_points = round(summary.agg(F.sum("weight")).first()[0] or 0)
        new_centres = fit_summary_centres(
            summary, k, len(MODEL_FEATURES), KMeansSettings(seed=seed)
        )
        rows = [
            (label, feature, coordinate, n_points)
            for label, centre in enumerate(sorted(new_centres.tolist()), start=1)
            for feature, coordinate in zip(MODEL_FEATURES, centre)
        ]
        summaries.put(summary, batch_id)
        centres.put(create_small_df(spark, rows, _CENTRES).coalesce(1), batch_id)

    stats_df = SnapshotTable(spark, f"{output_dir}/statistics").current_or(
        compute_stats
    )
    vector = Standardizer.from_table(stats_df, MODEL_FEATURES).vector()
    updates = read_song_updates(spark, input_dir, files_per_batch).filter(
        all_finite(MODEL_FEATURES)
    )
    points = updates.select(vector.alias("vector"), F.lit(1.0).alias("weight"))
    for_each_batch(points, update_model, output_dir)
    return centres.read_last()
