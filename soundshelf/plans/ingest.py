"""Jobs that validate and ingest the CSV files in ``song_files``."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.functions import csv_text
from soundshelf.functions.numeric import all_finite
from soundshelf.operators import recommend
from soundshelf.operators.catalog import to_feature_vectors
from soundshelf.operators.clusters import compute_cluster_stats
from soundshelf.operators.joins import join_figures, filter_by_keys
from soundshelf.operators.kmeans import nearest_centre
from soundshelf.operators.ordering import top_n_per_group
from soundshelf.operators.pca import PrincipalComponents
from soundshelf.plans.inputs import load_model_songs
from soundshelf.runtime import run_concurrently, materialize, output_folder
from soundshelf.schema import DISPLAY_COLUMNS, MODEL_FEATURES, SONG_TYPES, label_column
from soundshelf.sources import deliveries
from soundshelf.sources.cluster_folders import ClusterFolders
from soundshelf.sources.tables import read_table, write_table


def load_song_files(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files into one typed table, quarantining invalid files and records.

    Writes ``songs`` and ``quarantine``, and returns ``songs``. Records are not deduplicated.
    """
    output_dir = output_folder(spark, output_dir, "load_song_files")
    validated = materialize(
        deliveries.validate_records(read_table(spark, input_dir, "song_files"))
    )
    songs, _ = run_concurrently(
        spark,
        lambda: write_table(deliveries.accepted(validated), output_dir, "songs"),
        lambda: write_table(
            deliveries.get_rejected_records(validated), output_dir, "quarantine"
        ),
    )
    return songs


def onboard_delivered_songs(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    top_n: int = recommend.TOP_N,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign new songs from delivered files to their nearest cluster and generate recommendations.

    A song is new if its id is not in the catalog; its latest complete record is used. Clusters are
    assigned in the catalog's PCA space, and only existing catalog songs are recommended.
    Overwrites ``quarantine``, and overwrites ``clusters`` with both the existing and the new songs.
    """
    label = label_column(cluster_type)
    output_dir = output_folder(spark, output_dir, "onboard_delivered_songs")
    songs, song_files = (
        read_table(spark, input_dir, name) for name in ("songs", "song_files")
    )
    catalog = load_model_songs(spark, input_dir, *songs.columns, label)
    pca = PrincipalComponents.fit(catalog, MODEL_FEATURES)
    cluster_stats = compute_cluster_stats(
        to_feature_vectors(catalog, label, vector=pca.scores()), label, pca.n_kept()
    )
    if not cluster_stats:
        raise ValueError(
            f"no complete song has a {label}, so there is nowhere to file new ones"
        )
    labels, _, centroids, _ = zip(*cluster_stats)

    validated = materialize(deliveries.validate_records(song_files))
    write_table(deliveries.get_rejected_records(validated), output_dir, "quarantine")
    nearest_label = nearest_centre(pca.scores(), np.array(centroids), labels).label
    new_songs = materialize(
        _extract_new_songs(validated, song_files, songs).withColumn(
            label, nearest_label
        )
    )
    all_songs = catalog.unionByName(new_songs.drop("file_id"), allowMissingColumns=True)
    ClusterFolders(spark, output_dir, cluster_type).write(all_songs)
    recs = recommend.recommend_within_cluster(new_songs, catalog, label, top_n)
    recommended_ids = recs.select("id", F.col("neighbours.id").alias("recommended"))
    return new_songs.select("id", "file_id", label).join(recommended_ids, "id")


def _extract_new_songs(
    validated: DataFrame, song_files: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return the latest complete record, with its ``file_id``, for each id not in ``songs``."""
    records = deliveries.accepted(validated, "record_number").filter(
        all_finite(MODEL_FEATURES)
    )
    existing_ids = filter_by_keys(songs.select("id"), records.select("id"))
    file_timestamps = song_files.select("file_id", "received_at")
    timestamped = join_figures(
        records, file_timestamps, "file_id", spread_by="record_number"
    )
    latest_first = [
        F.desc(name) for name in ("received_at", "file_id", "record_number")
    ]
    latest_records = top_n_per_group(timestamped, ["id"], latest_first, 1)
    return latest_records.join(existing_ids, "id", "left_anti").select(
        "file_id", *SONG_TYPES
    )


def rejection_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rejected files and records by reason, to help data providers prioritize fixes.

    ``n_files`` is the number of affected files. ``n_records`` is 0 for file-level rejections.
    """
    validated = materialize(
        deliveries.validate_records(read_table(spark, input_dir, "song_files"))
    )
    return (
        deliveries.get_rejected_records(validated)
        .groupBy("reason")
        .agg(
            F.count_distinct("file_id").alias("n_files"),
            F.count_if(F.col("record_number") > 0).alias("n_records"),
        )
    )


def check_file_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each file's header against the columns required for recommendation and evaluation.

    ``strict_ok`` files have every column required for recommendation. ``lenient_ok`` files have the
    id and at least two of name, artists and popularity, which is enough to describe a song.
    """
    header = F.col("header")
    n_missing_metadata = F.size(
        deliveries.missing_columns(header, [*DISPLAY_COLUMNS, "popularity"])
    )
    checks = (
        read_table(spark, input_dir, "song_files")
        .withColumn("header", csv_text.header(F.col("body")))
        .withColumn(
            "missing_required", deliveries.missing_columns(header, DISPLAY_COLUMNS)
        )
        .withColumn(
            "missing_features", deliveries.missing_columns(header, MODEL_FEATURES)
        )
    )
    return checks.select(
        "file_id",
        "missing_required",
        "missing_features",
        (F.size("missing_required") + F.size("missing_features") == 0).alias(
            "strict_ok"
        ),
        (F.array_contains(header, "id") & (n_missing_metadata <= 1)).alias(
            "lenient_ok"
        ),
    )


def infer_file_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all its records to detect schema drift."""
    return deliveries.infer_types(read_table(spark, input_dir, "song_files"))
