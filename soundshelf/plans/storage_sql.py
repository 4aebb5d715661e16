"""DuckDB reference queries for the storage jobs."""

from soundshelf.plans.inputs_sql import (
    IS_COMPLETE,
    SONG_COLUMNS,
    UPDATED_CTE,
    format_each,
)
from soundshelf.schema import AUDIO_FEATURES, DISPLAY_COLUMNS

EXPORT_SONGS_CSV = f"""
SELECT * REPLACE (
    {format_each("nullif({0}, 'NA') AS {0}", DISPLAY_COLUMNS)},
    {format_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", AUDIO_FEATURES)})
FROM songs"""

WRITE_CLUSTER_FOLDERS = """
SELECT cluster_shelf, count(*) AS n_rows, count(DISTINCT id) AS n_songs,
    sum(duration_ms)::BIGINT AS total_duration_ms
FROM songs WHERE cluster_shelf IS NOT NULL GROUP BY cluster_shelf"""

READ_ONE_CLUSTER = "SELECT * FROM songs WHERE cluster_shelf IN (3, 99)"

_INDEX_COVERAGE = f"""
SELECT DISTINCT id, true AS by_id, {IS_COMPLETE} AND name IS NOT NULL AS by_name,
    {IS_COMPLETE} AS by_sound, {IS_COMPLETE} AND cluster_shelf IS NOT NULL AS by_sound_in_cluster
"""

INDEX_CATALOG = f"{_INDEX_COVERAGE} FROM songs"

UPDATE_CATALOG_INDEX = f"WITH {UPDATED_CTE} {_INDEX_COVERAGE} FROM updated"

MERGE_SONG_UPDATES = f"WITH {UPDATED_CTE} SELECT {SONG_COLUMNS} FROM updated"
