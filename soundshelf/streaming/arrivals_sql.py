"""DuckDB query for the output of the cleaning stream after all updates are processed."""

from soundshelf.plans.inputs_sql import format_each, prepared
from soundshelf.schema import AUDIO_FEATURES

STREAM_PREPARE_SONGS = f"""
SELECT DISTINCT update_id, id, {format_each("{0}", AUDIO_FEATURES)}
FROM {prepared("song_updates", AUDIO_FEATURES, by="songs")} WHERE NOT withdrawn"""
