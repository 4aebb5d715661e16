"""DuckDB reference queries for the similarity jobs that have exact results."""

from soundshelf.plans.inputs_sql import (
    COMPLETE,
    IS_COMPLETE,
    LATEST_UPDATES_CTE,
    UPDATED_CTE,
    format_each,
    nearest,
    scaled,
)
from soundshelf.schema import AUDIO_FEATURES

CATALOG_NEIGHBOURS = f"WITH {COMPLETE} SELECT * FROM {nearest('complete')}"


def _neighbour_lists_sql(catalog: str) -> str:
    return f"""(
        SELECT s.id, coalesce(list(n.id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS ids
        FROM {catalog} s LEFT JOIN {nearest(catalog, catalog)} n ON seed_id = s.id GROUP BY s.id)"""


REFRESH_NEIGHBOURS = f"""
WITH {COMPLETE}, {UPDATED_CTE}, renewed AS MATERIALIZED (SELECT * FROM updated WHERE {IS_COMPLETE})
SELECT id, a.ids AS old_neighbours, b.ids AS new_neighbours
FROM {_neighbour_lists_sql("complete")} a FULL JOIN {_neighbour_lists_sql("renewed")} b USING (id)
WHERE a.ids IS DISTINCT FROM b.ids"""

NEIGHBOURS_OF_NEW_SONGS = f"""
WITH {COMPLETE}, {LATEST_UPDATES_CTE},
seeds AS (
    SELECT * FROM last_updates ANTI JOIN songs USING (id) WHERE NOT withdrawn AND {IS_COMPLETE})
SELECT seed_id, rank, id, name, artists, distance
FROM {nearest("seeds")} JOIN complete USING (id)"""

EMBEDDING_NEIGHBOURS = f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id AS id, embedding::DOUBLE[] AS v, len(embedding) AS n FROM embeddings
    WHERE n > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = n)
SELECT seed_id, rank, id AS vec_id, distance
FROM {nearest("usable", "usable", "list_distance(s.v, c.v)", "s.n = c.n", decimals=9)}"""

_HAS_AUDIO_FEATURES = format_each("isfinite({0})", AUDIO_FEATURES, " AND ")
_AUDIO_DISTANCE = (
    f"sqrt({format_each('coalesce(pow(s.{0} - c.{0}, 2), 0)', AUDIO_FEATURES, ' + ')})"
)
NEAREST_GENRE = f"""
WITH sounds AS (SELECT DISTINCT * FROM songs WHERE {_HAS_AUDIO_FEATURES}),
profiles AS (SELECT * FROM genre_profiles WHERE {_HAS_AUDIO_FEATURES})
SELECT id, best.genres, best.distance FROM (
    SELECT id, min(struct_pack(key := round(distance, 9), genres, distance)) AS best
    FROM (
        SELECT s.id, c.genres, {_AUDIO_DISTANCE} AS distance
        FROM {scaled("sounds", AUDIO_FEATURES)} s, {scaled("profiles", AUDIO_FEATURES, "sounds")} c)
    GROUP BY id)"""
