"""DuckDB reference queries for the recommendation jobs."""

from soundshelf.plans.inputs_sql import (
    COMPLETE,
    IS_COMPLETE,
    IS_REQUESTED,
    SAME_SHELF,
    SONG_COLUMNS,
    STANDARDIZED_CTE,
    format_each,
    euclidean_distance,
    nearest,
    relevant,
)
from soundshelf.schema import COMPARISONS, MODEL_FEATURES

RECOMMEND_IN_CLUSTER = f"""
WITH {COMPLETE}, seeds AS (SELECT * FROM complete WHERE {IS_REQUESTED})
SELECT seed_id, rank, id, name, artists, distance
FROM {nearest("seeds", among=SAME_SHELF)} JOIN complete USING (id)"""

RECOMMEND_FROM_CLUSTER_FILES = f"""
SELECT song_id AS seed_id, status, coalesce(rank, 0) AS rank, id, nullif(name, 'NA') AS name,
    nullif(artists, 'NA') AS artists, distance
FROM (
    SELECT DISTINCT song_id, CASE
        WHEN id IS NULL THEN 'unknown' WHEN cluster_shelf IS NULL THEN 'no_cluster_file'
        WHEN NOT {IS_COMPLETE} THEN 'incomplete' ELSE 'ok' END AS status
    FROM song_requests LEFT JOIN songs ON id = song_id WHERE song_id IS NOT NULL)
LEFT JOIN ({RECOMMEND_IN_CLUSTER}) found ON found.seed_id = song_id"""

REPLAY_REQUEST_HISTORY = f"""
WITH asked AS (
    SELECT DISTINCT request_id, song_id, requested_at FROM song_requests WHERE song_id IS NOT NULL),
states AS MATERIALIZED (
    SELECT *, {IS_COMPLETE} AS complete, lead(changed_at, 1, 'infinity')
        OVER (PARTITION BY id ORDER BY changed_at, update_id) AS until
    FROM (
        SELECT {SONG_COLUMNS}, changed_at, update_id, withdrawn FROM song_updates
        UNION SELECT {SONG_COLUMNS}, '-infinity'::TIMESTAMP, 0, false FROM songs)
    QUALIFY NOT withdrawn),
seeds AS MATERIALIZED (
    FROM asked LEFT JOIN states
    ON id = song_id AND changed_at <= requested_at AND requested_at < until),
answers AS (
    SELECT request_id, min_by(c.id, ({euclidean_distance()}, c.id), 5) AS ids
    FROM seeds s JOIN states c ON {SAME_SHELF} AND s.id <> c.id AND s.complete AND c.complete
        AND c.changed_at <= requested_at AND requested_at < c.until
    GROUP BY request_id)
SELECT request_id, song_id, CASE
    WHEN id IS NULL THEN 'unknown' WHEN NOT complete THEN 'incomplete'
    WHEN cluster_shelf IS NULL THEN 'no_cluster' ELSE 'ok' END AS status,
    coalesce(ids, []) AS recommended
FROM seeds LEFT JOIN answers USING (request_id)"""

_BY_NAME_CTE = f"""{COMPLETE},
seeds AS (SELECT * FROM complete WHERE name IN (SELECT song_name FROM song_requests)),
by_name AS MATERIALIZED (
    SELECT s.name AS seed_name, seed_id, rank, n.id, c.name, c.artists, c.popularity, distance
    FROM {nearest("seeds")} n JOIN seeds s ON s.id = seed_id JOIN complete c ON c.id = n.id)"""

RECOMMEND_BY_NAME = f"WITH {_BY_NAME_CTE} SELECT * FROM by_name"

RECOMMEND_STANDARDIZED = f"""
WITH {STANDARDIZED_CTE}, seeds AS (SELECT * FROM standardized WHERE {IS_REQUESTED})
SELECT seed_id, rank, id, name, artists, distance
FROM {nearest("seeds", "standardized", decimals=9)} JOIN complete USING (id)"""

_NEGATED_COSINE = (
    f"-({format_each('s.{0} * c.{0}', MODEL_FEATURES, ' + ')}) / (s.norm * c.norm)"
)
RECOMMEND_BY_COSINE = f"""
WITH {STANDARDIZED_CTE},
directed AS (
    SELECT *, sqrt({format_each("{0} * {0}", MODEL_FEATURES, " + ")}) AS norm
    FROM standardized WHERE norm > 0),
seeds AS (SELECT * FROM directed WHERE {IS_REQUESTED})
SELECT seed_id, rank, id, name, artists, -distance AS similarity
FROM {nearest("seeds", "directed", _NEGATED_COSINE, SAME_SHELF, decimals=9)}
JOIN complete USING (id)"""

_COORDINATES = " UNION ALL ".join(
    f"SELECT '{comparison}' AS comparison, id, name, {x} AS x, {y} AS y FROM complete"
    for comparison, (x, y) in COMPARISONS.items()
)
COMPARISON_SET = f"""
WITH {_BY_NAME_CTE},
titles AS (
    SELECT name AS song_name, 'Selected Song' AS category, name FROM seeds
    UNION SELECT seed_name, 'Recommended', name FROM by_name)
SELECT song_name, comparison, category, id, name, x, y
FROM (SELECT DISTINCT song_name, comparison FROM song_requests)
JOIN titles USING (song_name) JOIN ({_COORDINATES}) USING (comparison, name)
QUALIFY count(*) OVER (PARTITION BY song_name, comparison) >= 2"""

ANSWER_SONG_SELECTIONS = f"""
WITH {_BY_NAME_CTE},
lists AS (SELECT seed_id, list(id ORDER BY rank) AS ids FROM by_name GROUP BY seed_id),
matches AS (SELECT DISTINCT seed_id, c.id, c.popularity FROM by_name JOIN complete c USING (name))
SELECT s.id AS seed_id, s.name AS seed_name, coalesce(any_value(ids), []) AS recommended,
    count(m.id) AS matched,
    count(*) FILTER ({relevant("m.popularity", "s.popularity")}) AS relevant,
    relevant / nullif(matched, 0) AS precision_at_k
FROM seeds s LEFT JOIN lists l ON l.seed_id = s.id LEFT JOIN matches m ON m.seed_id = s.id
GROUP BY s.id, s.name"""
