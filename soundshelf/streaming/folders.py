"""Streaming job that incrementally updates the per-cluster song folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.operators.catalog import deduplicate_by_id
from soundshelf.runtime import output_folder
from soundshelf.schema import label_column
from soundshelf.sources.live_folders import COMPACT_SHARE, LiveFolders
from soundshelf.sources.tables import read_table
from soundshelf.streaming.runner import for_each_batch, read_stream


def stream_cluster_folders(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    compact_share: float = COMPACT_SHARE,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply ``song_updates`` to the folders in ``clusters`` and return their current songs.

    Each batch appends only its own changes, and a cluster is compacted once its changes reach
    ``compact_share`` of its size. Read the folders with ``ClusterFolders``. The streaming state
    holds each song's latest update, including withdrawals, so stale out-of-order updates have no
    effect.
    """
    label_col = label_column(cluster_type)
    output_dir = output_folder(spark, output_dir, "stream_cluster_folders")
    songs = read_table(spark, input_dir, "songs")
    base_df = deduplicate_by_id(songs, *songs.columns).withColumn(
        "update_id", F.lit(None).cast("long")
    )
    folders = LiveFolders(spark, output_dir, label_col, base_df.schema, compact_share)
    folders.fill_once(base_df)

    state = F.struct("changed_at", "update_id", "withdrawn", *songs.drop("id").columns)
    latest_updates = (
        read_stream(spark, input_dir, "song_updates", files_per_batch)
        .groupBy("id")
        .agg(F.max(state).alias("last"))
        .select("id", "last.*")
    )
    for_each_batch(latest_updates, folders.apply, output_dir, mode="update")
    return folders.read().select("id", label_col, "name", "popularity", "update_id")
