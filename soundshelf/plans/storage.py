"""Jobs that persist the catalog: CSV export, cluster folders, indexing and merging updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.operators.catalog import last_updates, deduplicate_by_id
from soundshelf.operators.catalog_index import MERGE_SHARE, CatalogIndex
from soundshelf.operators.joins import anti_join, semi_join
from soundshelf.operators.profiling import union_with_source
from soundshelf.operators.stored_cells import CELL_ROWS
from soundshelf.runtime import materialize, output_folder
from soundshelf.schema import label_column
from soundshelf.sources.cluster_folders import ClusterFolders
from soundshelf.sources.csv_files import LINE_END, read_csv, write_csv
from soundshelf.sources.snapshots import SnapshotTable
from soundshelf.sources.tables import read_table


def export_songs_csv(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as ``exported/songs.csv``, and return what reading it back gives.

    Every value survives, except that NaN and the text ``NA`` come back as null.
    """
    songs = read_table(spark, input_dir, "songs")
    output_dir = output_folder(spark, output_dir, "export_songs_csv")
    path = write_csv(songs, output_dir, "exported/songs.csv")
    return read_csv(spark, path, songs.schema, LINE_END)


def write_cluster_folders(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    file_format: str = "parquet",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the catalog partitioned by cluster, and return summary statistics for each folder."""
    songs = read_table(spark, input_dir, "songs")
    output_dir = output_folder(spark, output_dir, "write_cluster_folders")
    folders = ClusterFolders(spark, output_dir, cluster_type, file_format)
    folders.write(songs)
    return (
        folders.read(schema=songs.schema)
        .groupBy(folders.label)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_songs"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
    )


def read_one_cluster(
    spark: SparkSession,
    input_dir: str,
    *,
    labels: Sequence[int] = (3, 99),
    cluster_type: str = "shelf",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the catalog partitioned by cluster, then read only the folders for ``labels``."""
    songs = read_table(spark, input_dir, "songs")
    output_dir = output_folder(spark, output_dir, "read_one_cluster")
    folders = ClusterFolders(spark, output_dir, cluster_type)
    folders.write(songs)
    return folders.read(labels, songs.schema).select(*songs.columns)


def index_catalog(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    cell_rows: int = CELL_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Index the catalog by id, title and features, so that small request batches avoid a full scan.

    Pass the output directory to the lookup and recommendation jobs as ``index_dir``. Each cell
    holds about ``cell_rows`` similar songs. Returns which index layouts contain each song, read
    back from the written index.
    """
    label = label_column(cluster_type)
    output_dir = output_folder(spark, output_dir, "index_catalog")
    index = CatalogIndex.build(
        read_table(spark, input_dir, "songs"), output_dir, label, cell_rows
    )
    return _get_index_coverage(index, label)


def update_catalog_index(
    spark: SparkSession,
    input_dir: str,
    *,
    cluster_type: str = "shelf",
    cell_rows: int = CELL_ROWS,
    merge_share: float = MERGE_SHARE,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply ``song_updates`` to the index, so that lookups never return withdrawn or stale songs.

    If the output directory has no index yet, ``songs`` is indexed first. Only changed songs are
    written, until they exceed ``merge_share`` of the catalog and the index is rebuilt. Feeds may be
    replayed or arrive out of order. Returns which index layouts contain each song, read back from
    the updated index.
    """
    label = label_column(cluster_type)
    output_dir = output_folder(spark, output_dir, "update_catalog_index")
    updates = read_table(spark, input_dir, "song_updates")
    try:
        CatalogIndex.open(spark, output_dir)
    except FileNotFoundError:
        CatalogIndex.build(
            read_table(spark, input_dir, "songs"), output_dir, label, cell_rows
        )
    return _get_index_coverage(
        CatalogIndex.update(updates, output_dir, label, cell_rows, merge_share), label
    )


def merge_song_updates(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, changed and withdrawn songs into the ``catalog`` table and return active songs.

    The first run initializes the table from ``songs``. It keeps each song's latest update,
    including tombstones for withdrawals, so feeds can be replayed or merged out of order. An
    interrupted run leaves the previous snapshot intact.
    """
    songs = read_table(spark, input_dir, "songs")
    updates = read_table(spark, input_dir, "song_updates").drop("received_at")
    output_dir = output_folder(spark, output_dir, "merge_song_updates")
    catalog = SnapshotTable(spark, f"{output_dir}/catalog")
    snapshot = catalog.current_or(lambda: deduplicate_by_id(songs, *songs.columns))
    # Rank only the songs that have updates; copy the rest unchanged.
    changed_ids = materialize(updates.select("id").distinct())
    matched = semi_join(snapshot, changed_ids)
    unmatched = anti_join(snapshot, changed_ids)
    # Rows from the initial load have no change timestamp, so any update supersedes them.
    latest = last_updates(matched.unionByName(updates, allowMissingColumns=True))
    merged = catalog.publish(latest.unionByName(unmatched, allowMissingColumns=True))
    return merged.filter("withdrawn IS NOT TRUE").select(*songs.columns)


def _get_index_coverage(index: CatalogIndex, label: str) -> DataFrame:
    layouts = index.contents(label)
    coverage_flags = (
        F.bool_or(F.col("source") == name).alias(name) for name in layouts
    )
    return union_with_source(layouts).groupBy("id").agg(*coverage_flags)
