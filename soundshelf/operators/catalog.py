"""Song catalog transformations: deduplication, feature completeness filters and updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.functions.numeric import all_finite
from soundshelf.functions.vectors import feature_vector
from soundshelf.operators.joins import split_by_bloom_filter
from soundshelf.operators.ordering import top_n_per_group
from soundshelf.runtime import materialize
from soundshelf.schema import MODEL_FEATURES, require_columns


def deduplicate_by_id(songs: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` once per song, assuming rows that share an id are identical."""
    selected_cols = list(dict.fromkeys(["id", *columns]))
    require_columns(songs, selected_cols, "songs")
    return songs.select(*selected_cols).distinct()


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Deduplicate songs like :func:`deduplicate_by_id`, keeping all columns.

    Scans the input three times, but shuffles only a hash for most rows.
    """
    hashed = songs.select(
        "id", *songs.drop("id").columns, F.xxhash64("id").alias("_hash")
    )
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        hashed, materialize(duplicate_hashes)
    )
    return unique_rows.union(possible_duplicates.distinct()).drop("_hash")


def filter_complete_rows(
    songs: DataFrame, *columns: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return ``id``, ``columns`` and ``features`` for rows whose features are all finite."""
    selected_cols = list(dict.fromkeys(["id", *columns, *features]))
    require_columns(songs, selected_cols, "songs")
    return songs.filter(all_finite(features)).select(*selected_cols)


def get_complete_songs(
    songs: DataFrame, *columns: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the deduplicated result of :func:`filter_complete_rows`."""
    return filter_complete_rows(songs, *columns, features=features).distinct()


def incomplete_songs(
    songs: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return ``id`` and ``missing_features`` for songs excluded by :func:`get_complete_songs`."""
    missing = F.array_compact(
        F.array(*(F.when(~all_finite([f]), F.lit(f)) for f in features))
    )
    incomplete_rows = songs.filter(~all_finite(features))
    return incomplete_rows.select("id", missing.alias("missing_features")).distinct()


def to_feature_vectors(
    songs: DataFrame, *columns: str, vector: Column | None = None
) -> DataFrame:
    """Select ``id``, ``columns`` and ``vector``, which defaults to the unscaled model features."""
    vector = feature_vector(MODEL_FEATURES) if vector is None else vector
    return songs.select("id", *columns, vector.alias("vector"))


def last_updates(updates: DataFrame) -> DataFrame:
    """Return each song's latest update by ``changed_at``, then by highest ``update_id``."""
    latest_first = [F.desc_nulls_last("changed_at"), F.desc_nulls_last("update_id")]
    return top_n_per_group(updates, ["id"], latest_first, 1).drop("rank")


def apply_updates(songs: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`last_updates`. ``songs`` must be unique by id."""
    unchanged = songs.join(latest_updates.select("id"), "id", "left_anti")
    return unchanged.unionByName(
        latest_updates.filter(~F.col("withdrawn")).select(*songs.columns)
    )


def titles_by_initial(songs: DataFrame, letters: Sequence[str]) -> DataFrame:
    """Return ``letter``, ``id`` and ``name`` of songs whose name starts with one of ``letters``."""
    initial = F.substring("name", 1, 1)
    matching_songs = deduplicate_by_id(
        songs.filter(initial.isin(list(letters))), "name"
    )
    return matching_songs.select(initial.alias("letter"), "id", "name")
