"""Input loading and preparation shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from soundshelf.operators.catalog import (
    apply_updates,
    filter_complete_rows,
    last_updates,
    deduplicate_by_id,
    deduplicate_songs,
)
from soundshelf.operators.joins import semi_join
from soundshelf.operators.recommend import requested_ids
from soundshelf.runtime import materialize
from soundshelf.sources.tables import has_enough_splits, read_table


def load_model_songs(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Load complete songs with features and ``columns``, deduplicated and materialized for reuse.

    A full shuffle is used only for small tables with few files, where it also improves parallelism.
    """
    songs = filter_complete_rows(read_table(spark, input_dir, "songs"), *columns)
    return materialize(
        deduplicate_songs(songs) if has_enough_splits(songs) else songs.distinct()
    )


def filter_requested_songs(
    spark: SparkSession, input_dir: str, songs: DataFrame
) -> DataFrame:
    """Filter ``songs`` to the ids in ``song_requests``. ``songs`` must be unique by id."""
    ids = requested_ids(read_table(spark, input_dir, "song_requests"))
    return materialize(semi_join(songs, ids))


def load_updated_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the catalog with all ``song_updates`` applied, one row per song."""
    # Repartition by id so that deduplication and the join with the updates share one shuffle.
    songs = read_table(spark, input_dir, "songs").repartition("id")
    latest_updates = last_updates(read_table(spark, input_dir, "song_updates"))
    return apply_updates(deduplicate_by_id(songs, *songs.columns), latest_updates)
