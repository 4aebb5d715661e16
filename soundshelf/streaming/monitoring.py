"""Streaming jobs that compute daily monitoring metrics.

Each batch appends partial aggregates per day to a table, and these are combined on read. There is
no lateness cutoff, so late-arriving rows always count towards their event date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.operators.catalog import deduplicate_by_id
from soundshelf.operators.distributions import unpivot_features
from soundshelf.operators.precision import TOLERANCE_PERCENT, score_by_id
from soundshelf.operators.standardize import Standardizer
from soundshelf.runtime import materialize, output_folder
from soundshelf.schema import MODEL_FEATURES
from soundshelf.sources.snapshots import SnapshotTable
from soundshelf.sources.tables import read_table
from soundshelf.streaming.runner import (
    BatchTable,
    read_song_updates,
    deduplicate_stream,
    for_each_batch,
    read_stream,
    utc_date,
)

_FEATURE_SUMS = (
    "change_date date, feature string, n bigint, total double, low double, high double"
)
_PRECISION_SUMS = "list_date date, origin string, n bigint, scored bigint, total double"


def stream_feature_drift(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track daily feature drift of incoming songs against the catalog to decide when to refit.

    ``shift`` is the z-score of the daily mean, using the catalog statistics saved in ``baseline``.
    """
    output_dir = output_folder(spark, output_dir, "stream_feature_drift")
    daily_sums = BatchTable(spark, f"{output_dir}/daily_sums", _FEATURE_SUMS)

    def compute_baseline() -> DataFrame:
        songs = deduplicate_by_id(
            read_table(spark, input_dir, "songs"), *MODEL_FEATURES
        )
        return Standardizer.fit(songs, MODEL_FEATURES).table(spark).coalesce(1)

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("change_date", utc_date(batch_df, "changed_at"))
        values = unpivot_features(
            dated_df, MODEL_FEATURES, keep=["change_date"]
        ).dropna(subset=["value"])
        batch_sums = values.groupBy("change_date", "feature").agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        daily_sums.put(batch_sums, batch_id)

    baseline = SnapshotTable(spark, f"{output_dir}/baseline").current_or(
        compute_baseline
    )
    for_each_batch(
        read_song_updates(spark, input_dir, files_per_batch),
        aggregate_batch,
        output_dir,
    )
    daily_stats = (
        daily_sums.read()
        .groupBy("change_date", "feature")
        .agg(
            F.sum("n").alias("n_values"),
            (F.sum("total") / F.sum("n")).alias("mean"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
    )
    shift = (F.col("mean") - F.col("feature_mean")) / F.col("feature_sd")
    joined_df = daily_stats.join(F.broadcast(baseline), "feature", "left")
    return joined_df.select(*daily_stats.columns, shift.alias("shift"))


def stream_daily_precision(
    spark: SparkSession,
    input_dir: str,
    *,
    percent: float = TOLERANCE_PERCENT,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the Precision@K of incoming ``pick_lists`` by day and origin."""
    output_dir = output_folder(spark, output_dir, "stream_daily_precision")
    daily_sums = BatchTable(spark, f"{output_dir}/daily_sums", _PRECISION_SUMS)
    songs = materialize(
        deduplicate_by_id(read_table(spark, input_dir, "songs"), "popularity")
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = materialize(
            batch_df.withColumn("list_date", utc_date(batch_df, "listed_at"))
        )
        scores = score_by_id(dated_df, songs, percent, keep=["list_date", "origin"])
        batch_sums = scores.groupBy("list_date", "origin").agg(
            F.count("*").alias("n"),
            F.count("precision_at_k").alias("scored"),
            F.sum("precision_at_k").alias("total"),
        )
        daily_sums.put(batch_sums, batch_id)

    pick_lists = read_stream(spark, input_dir, "pick_lists", files_per_batch)
    for_each_batch(
        deduplicate_stream(pick_lists, "list_id"), aggregate_batch, output_dir
    )
    return (
        daily_sums.read()
        .groupBy("list_date", "origin")
        .agg(
            F.sum("n").alias("n_lists"),
            F.sum("scored").alias("n_scored"),
            F.try_divide(F.sum("total"), F.sum("scored")).alias("mean_precision"),
        )
    )
