"""Jobs that look up songs by id, title or initial, or sample them at random."""

from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.operators.catalog import deduplicate_by_id, titles_by_initial
from soundshelf.operators.catalog_index import CatalogIndex
from soundshelf.operators.joins import filter_by_keys, measured_join
from soundshelf.operators.model_selection import METRIC_SAMPLE_SIZE
from soundshelf.operators.recommend import requested_ids
from soundshelf.operators.sampling import DEFAULT_SEED, sample_rows
from soundshelf.runtime import materialize_with_count
from soundshelf.schema import require_columns
from soundshelf.sources.tables import read_table, row_position


def lookup_requested_songs(
    spark: SparkSession, input_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Look up the song and shelf for each request by id, flagging ids that are not found.

    With ``index_dir``, the output directory of ``index_catalog``, a small batch of requests reads
    only the row groups that contain its songs.
    """
    detail_cols = ("name", "artists", "popularity", "cluster_shelf")
    requests = read_table(spark, input_dir, "song_requests").select(
        "request_id", "song_id"
    )
    if index_dir is None:
        songs = read_table(spark, input_dir, "songs")
        require_columns(songs, ["id", *detail_cols], "songs")
        matched_songs = filter_by_keys(
            songs.select("id", *detail_cols), requested_ids(requests)
        )
    else:
        index = CatalogIndex.open(spark, index_dir)
        matched_songs = index.with_ids(requested_ids(requests)).select(
            "id", *detail_cols
        )
    by_id = requests.filter(F.col("song_id").isNotNull()).distinct()
    resolved = measured_join(
        by_id,
        matched_songs.withColumn("song_id", F.col("id")),
        "song_id",
        "request_id",
        "left",
    )
    found = F.col("id").isNotNull().alias("found")
    return resolved.select("request_id", "song_id", found, *detail_cols)


def browse_by_initial(
    spark: SparkSession, input_dir: str, *, letters: str = ascii_uppercase
) -> DataFrame:
    """List songs by the first letter of their title (case-sensitive) for the title picker."""
    return titles_by_initial(read_table(spark, input_dir, "songs"), letters)


def picked_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the catalog rows that match any pick in ``pick_lists`` by id or by title."""
    picks = read_table(spark, input_dir, "pick_lists").select(F.inline("picks"))
    songs = read_table(spark, input_dir, "songs")
    songs = songs.select(
        "id", "name", "popularity", row_position(songs).alias("position")
    )
    for key in ("id", "name"):
        picked_keys = picks.select(key).distinct().withColumn(f"by_{key}", F.lit(True))
        songs = measured_join(songs, picked_keys, key, spread_by="position", how="left")
    flag_cols = ["by_id", "by_name"]
    matched_songs = songs.filter("by_id OR by_name").fillna(False, flag_cols)
    return matched_songs.select("id", "name", "popularity", *flag_cols)


def sample_songs(
    spark: SparkSession,
    input_dir: str,
    *,
    size: int = METRIC_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``size`` songs, or all if there are fewer."""
    songs = read_table(spark, input_dir, "songs")
    songs, count = materialize_with_count(
        deduplicate_by_id(songs, "name", "year", "popularity", "cluster_shelf")
    )
    return sample_rows(songs, size, seed, count)


def ambiguous_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the titles shared by multiple songs, for which a request by name is ambiguous."""
    songs = read_table(spark, input_dir, "songs").filter(F.col("name").isNotNull())
    duplicate_names = (
        deduplicate_by_id(songs, "name", "artists", "popularity")
        .groupBy("name")
        .agg(
            F.count("*").alias("n_songs"),
            F.count_distinct("artists").alias("n_artists"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
        )
        .filter("n_songs >= 2")
    )
    request_counts = (
        read_table(spark, input_dir, "song_requests")
        .groupBy(F.col("song_name").alias("name"))
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    return duplicate_names.join(request_counts, "name", "left").fillna(
        0, ["n_requests"]
    )
