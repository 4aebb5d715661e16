"""Streaming jobs that ingest song files, clean song updates and assign them to clusters."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions.numeric import all_finite
from soundshelf.operators.catalog import to_feature_vectors, get_complete_songs
from soundshelf.operators.cleaning import Cleaner
from soundshelf.operators.clusters import compute_cluster_stats
from soundshelf.operators.kmeans import PLACE_TYPE, nearest_centre
from soundshelf.operators.pca import PrincipalComponents
from soundshelf.runtime import (
    run_concurrently,
    materialize,
    output_folder,
    create_small_df,
)
from soundshelf.schema import AUDIO_FEATURES, MODEL_FEATURES, SONG_TYPES, label_column
from soundshelf.sources import deliveries
from soundshelf.sources.snapshots import SnapshotTable
from soundshelf.sources.tables import read_table
from soundshelf.streaming.runner import (
    BatchTable,
    append_stream_to_table,
    read_song_updates,
    for_each_batch,
    read_stream,
)

_SONGS = ", ".join(
    ["file_id bigint", *(f"{name} {dtype}" for name, dtype in SONG_TYPES.items())]
)
_QUARANTINE = "file_id bigint, record_number int, reason string, record string"
_LEDGER = "file_id bigint, accepted boolean, n_loaded bigint, n_rejected bigint"


def stream_song_files(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each incoming CSV file once and return the cumulative ingest report (``ledger``).

    Valid records are appended to ``songs``, and rejected files and records to ``quarantine``.
    """
    output_dir = output_folder(spark, output_dir, "stream_song_files")
    songs = BatchTable(spark, f"{output_dir}/songs", _SONGS)
    quarantine = BatchTable(spark, f"{output_dir}/quarantine", _QUARANTINE)
    ingest_report = BatchTable(spark, f"{output_dir}/ledger", _LEDGER)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(deliveries.validate_records(batch_df))
        run_concurrently(
            batch_df.sparkSession,
            lambda: songs.put(deliveries.accepted(validated_df), batch_id),
            lambda: quarantine.put(
                deliveries.get_rejected_records(validated_df), batch_id
            ),
        )
        ingest_report.put(deliveries.build_ingest_report(validated_df), batch_id)

    for_each_batch(
        read_stream(spark, input_dir, "song_files", files_per_batch),
        ingest_batch,
        output_dir,
    )
    return ingest_report.read()


def stream_prepare_songs(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Scale and cap incoming songs using catalog statistics and append them to ``prepared_songs``.

    The ``statistics`` are saved on the first run and never change, so all rows share one scale.
    """
    output_dir = output_folder(spark, output_dir, "stream_prepare_songs")

    def compute_stats() -> DataFrame:
        songs = read_table(spark, input_dir, "songs")
        return Cleaner.fit(songs, AUDIO_FEATURES, "songs").figures(spark).coalesce(1)

    stats_df = SnapshotTable(spark, f"{output_dir}/statistics").current_or(
        compute_stats
    )
    updates = read_song_updates(spark, input_dir, files_per_batch)
    prepared_df = Cleaner.from_figures(stats_df, AUDIO_FEATURES).prepare(updates)
    output_df = prepared_df.select("update_id", "id", *AUDIO_FEATURES)
    return append_stream_to_table(output_df, output_dir, "prepared_songs")


def stream_assign_clusters(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming song's nearest cluster and PCA coordinates to ``placed_songs``.

    The model (``components`` and ``centres``) is fitted on the catalog once and saved.
    """
    label_col = label_column(cluster_type)
    output_dir = output_folder(spark, output_dir, "stream_assign_clusters")
    songs = get_complete_songs(read_table(spark, input_dir, "songs"), label_col)

    def fit_pca() -> DataFrame:
        return PrincipalComponents.fit(songs, MODEL_FEATURES).table(spark).coalesce(1)

    def fit_centres() -> DataFrame:
        points = to_feature_vectors(songs, label_col, vector=pca.scores())
        rows = [
            (s.label, s.centre)
            for s in compute_cluster_stats(points, label_col, pca.n_kept())
        ]
        return create_small_df(spark, rows, "label int, centre array<double>").coalesce(
            1
        )

    components_df = SnapshotTable(spark, f"{output_dir}/components").current_or(fit_pca)
    pca = PrincipalComponents.from_table(components_df)
    rows = sorted(
        SnapshotTable(spark, f"{output_dir}/centres").current_or(fit_centres).collect()
    )
    if rows:
        labels, centres = zip(*rows)
        assignment = nearest_centre(pca.scores(), np.array(centres), labels)
    else:
        assignment = F.lit(None).cast(PLACE_TYPE)

    updates = read_song_updates(spark, input_dir, files_per_batch).filter(
        all_finite(MODEL_FEATURES)
    )
    assigned_df = updates.withColumns(
        {**pca.map_position(), "place": assignment}
    ).select(
        "update_id",
        "id",
        "pca_x",
        "pca_y",
        F.col("place.label").alias(f"nearest_{cluster_type}"),
        "place.distance",
    )
    return append_stream_to_table(assigned_df, output_dir, "placed_songs")
