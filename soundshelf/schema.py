"""Catalog column definitions, named feature sets and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Audio feature columns, to which scaling and outlier capping are applied.
AUDIO_FEATURES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "valence",
    "speechiness",
    "tempo",
    "loudness",
)

# Columns used to compute distances for clustering and recommendations.
MODEL_FEATURES = (
    "valence",
    "acousticness",
    "danceability",
    "duration_ms",
    "energy",
    "instrumentalness",
    "key",
    "liveness",
    "loudness",
    "mode",
    "popularity",
    "speechiness",
    "tempo",
)

# Columns used in the correlation, trend and genre reports.
TRACK_FEATURES = (*AUDIO_FEATURES, "duration_ms", "explicit", "key", "mode")
CORRELATED_FEATURES = (*TRACK_FEATURES, "year")
TREND_FEATURES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "valence",
)
GENRE_FEATURES = ("valence", "energy", "danceability", "acousticness")

# The scatter plots a listener can choose from, with their x and y columns.
COMPARISONS = {
    "Energy vs Danceability": ("energy", "danceability"),
    "Valence vs Energy": ("valence", "energy"),
    "Tempo vs Speechiness": ("tempo", "speechiness"),
}

# Song columns displayed in a recommendation.
DISPLAY_COLUMNS = ("id", "name", "artists")

# Schema of an incoming song record, before cluster assignment.
SONG_TYPES = {
    "id": "string",
    "name": "string",
    "artists": "string",
    "year": "bigint",
    **dict.fromkeys(AUDIO_FEATURES, "double"),
    "duration_ms": "bigint",
    "explicit": "int",
    "key": "int",
    "mode": "int",
    "popularity": "int",
}

# Columns of the other tables that are strings even when every value looks numeric.
_TEXT_COLUMNS = ("song_id", "song_name", "input_song_id", "genres", "file_name", "body")


def column_type(table: str, name: str) -> str | None:
    """Return the required type of an input table's column, or None if it has no fixed type."""
    if name in _TEXT_COLUMNS:
        return "string"
    if table not in ("songs", "song_updates"):
        return None
    if name in map(label_column, ("shelf", "kmeans")):
        return "int"
    return "double" if name in ("pca_x", "pca_y") else SONG_TYPES.get(name)


def label_column(cluster_type: str) -> str:
    """Return the label column for a cluster type: ``shelf`` (editorial) or ``kmeans`` (fitted)."""
    return f"cluster_{cluster_type}"


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "input"
) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(columns) if name not in present]
    if missing:
        raise ValueError(f"{table} lacks the columns: {', '.join(missing)}")


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    present = set(df.columns)
    return [name for name in columns if name in present]
