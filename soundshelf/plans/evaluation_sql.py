"""DuckDB reference queries for the evaluation jobs."""

from itertools import product

from soundshelf.plans.inputs_sql import (
    COMPLETE,
    IS_REQUESTED,
    SAME_SHELF,
    STANDARDIZED_CTE,
    euclidean_distance,
    nearest,
    relevant,
)
from soundshelf.schema import MODEL_FEATURES

_SHELVED_CTE = (
    f"{COMPLETE}, shelved AS (SELECT * FROM complete WHERE cluster_shelf IS NOT NULL)"
)
_IS_RELEVANT = relevant("c.popularity", "s.popularity")


def _join_recommendations(seeds: str, neighbours: str) -> str:
    """Build SQL that left-joins each seed ``s`` to its recommended songs ``c``."""
    return f"""{seeds} s LEFT JOIN {neighbours} n ON seed_id = s.id
        LEFT JOIN complete c ON c.id = n.id"""


EVALUATE_RANDOM_SONG = f"""
WITH {_SHELVED_CTE},
drawn AS (
    SELECT * FROM shelved QUALIFY count(*) OVER (PARTITION BY cluster_shelf) > 1
    ORDER BY md5('42:' || id) LIMIT 1)
SELECT seed_id, s.popularity AS seed_popularity, rank, c.id, c.name, c.artists, c.popularity,
    avg(({_IS_RELEVANT})::INT) OVER () AS precision_at_k
FROM {_join_recommendations("drawn", nearest("drawn", among=SAME_SHELF))}"""

EVALUATE_RANDOM_SEEDS = f"""
WITH {_SHELVED_CTE}
SELECT s.id AS seed_id, s.cluster_shelf, s.popularity AS seed_popularity,
    coalesce(list(c.id ORDER BY rank) FILTER (c.id IS NOT NULL), []) AS recommended,
    coalesce(avg(({_IS_RELEVANT})::INT), 0) AS precision_at_k
FROM {_join_recommendations("shelved", nearest("shelved", among=SAME_SHELF))}
GROUP BY s.id, s.cluster_shelf, s.popularity"""

EVALUATE_AGAINST_PICKS = f"""
WITH {_SHELVED_CTE},
lists AS (
    SELECT DISTINCT list_id, input_song_id AS seed_id, picks FROM pick_lists
    WHERE input_song_id IN (SELECT id FROM shelved)),
targets AS (
    SELECT DISTINCT list_id, seed_id, pick.id FROM (SELECT *, unnest(picks) AS pick FROM lists)
    WHERE pick.id <> seed_id AND pick.id IN (SELECT id FROM complete)),
ranks AS (
    SELECT s.id AS seed_id, c.id,
        row_number() OVER (PARTITION BY s.id ORDER BY {euclidean_distance()}, c.id) AS rank
    FROM shelved s JOIN shelved c ON {SAME_SHELF} AND s.id <> c.id
    WHERE s.id IN (SELECT seed_id FROM targets))
SELECT list_id, count(id) AS n_targets, count(rank) AS n_in_cluster,
    count(*) FILTER (rank <= 5) AS n_hits, min(rank) AS best_rank,
    n_hits / nullif(n_targets, 0) AS recall_at_k
FROM lists LEFT JOIN targets USING (list_id, seed_id) LEFT JOIN ranks USING (seed_id, id)
GROUP BY list_id"""


def _match_counts_sql(join_key: str) -> str:
    """Build SQL for per-list counts of the songs that match a pick on ``join_key``."""
    return f"""(
        WITH catalog AS (SELECT DISTINCT id, name, popularity FROM songs),
        picked AS (
            SELECT DISTINCT list_id, pick.{join_key} AS pick
            FROM (SELECT list_id, unnest(picks) AS pick FROM pick_lists))
        SELECT list_id, count(s.id) > 0 AS known, count(c.id) AS matched,
            count(c.popularity + s.popularity) AS rated,
            count(*) FILTER ({_IS_RELEVANT}) AS relevant
        FROM (SELECT DISTINCT list_id, input_song_id FROM pick_lists)
        LEFT JOIN picked USING (list_id)
        LEFT JOIN catalog s ON s.id = input_song_id LEFT JOIN catalog c ON c.{join_key} = pick
        GROUP BY list_id)"""


PRECISION_AT_K = f"""
SELECT list_id, matched, CASE
    WHEN NOT known THEN NULL WHEN matched = 0 THEN 0 WHEN rated = matched THEN relevant / matched
    END AS precision_at_k
FROM {_match_counts_sql("id")}"""

PRECISION_AT_K_BY_NAME = f"""
SELECT list_id, matched,
    CASE WHEN rated = matched THEN relevant / nullif(matched, 0) END AS precision_at_k
FROM {_match_counts_sql("name")}"""

PRECISION_BY_CLUSTER = f"""
WITH {_SHELVED_CTE}
SELECT cluster_shelf, count(*) AS n_seeds, avg(score) AS mean_precision,
    count(*) FILTER (score = 0) AS n_zero, count(*) FILTER (score = 1) AS n_perfect
FROM (
    SELECT s.cluster_shelf, coalesce(avg(({_IS_RELEVANT})::INT), 0) AS score
    FROM {_join_recommendations("shelved", nearest("shelved", among=SAME_SHELF))}
    GROUP BY s.id, s.cluster_shelf)
GROUP BY cluster_shelf"""

PRECISION_GRID = f"""
WITH {_SHELVED_CTE},
grid AS (FROM unnest([1, 5, 10, 20]) a(top_n), unnest([5, 10, 20]) b(threshold_percent))
SELECT top_n, threshold_percent, count(score) AS n_seeds, avg(score) AS mean_precision
FROM grid LEFT JOIN (
    SELECT top_n, threshold_percent, coalesce(
        avg(({relevant("c.popularity", "s.popularity", "threshold_percent")})::INT)
            FILTER (rank <= top_n), 0) AS score
    FROM {_join_recommendations("shelved", nearest("shelved", among=SAME_SHELF, top_n=20))}, grid
    GROUP BY s.id, top_n, threshold_percent) USING (top_n, threshold_percent)
GROUP BY top_n, threshold_percent"""


def _feature_set_precision_sql(standardized: bool, with_popularity: bool) -> str:
    table = "standardized" if standardized else "complete"
    distance = euclidean_distance(
        [f for f in MODEL_FEATURES if with_popularity or f != "popularity"]
    )
    neighbours = nearest(
        f"(FROM {table} WHERE {IS_REQUESTED})", table, distance, decimals=9
    )
    return f"""
        SELECT {standardized} AS standardized, {with_popularity} AS with_popularity,
            count(*) AS n_seeds, avg(score) AS mean_precision
        FROM (
            SELECT coalesce(avg(({_IS_RELEVANT})::INT), 0) AS score
            FROM {_join_recommendations(f"(FROM complete WHERE {IS_REQUESTED})", neighbours)}
            GROUP BY s.id)"""


PRECISION_BY_FEATURE_SET = f"WITH {STANDARDIZED_CTE}" + " UNION ALL ".join(
    _feature_set_precision_sql(*flags) for flags in product((False, True), repeat=2)
)

CHANCE_PRECISION = f"""
WITH rated AS (
    SELECT DISTINCT id, cluster_shelf, popularity FROM songs
    WHERE cluster_shelf IS NOT NULL AND popularity IS NOT NULL)
SELECT s.id, count(c.id) AS n_candidates, count(*) FILTER ({_IS_RELEVANT}) AS n_relevant,
    coalesce(n_relevant / nullif(n_candidates, 0), 0) AS chance
FROM rated s LEFT JOIN rated c ON {SAME_SHELF} AND s.id <> c.id GROUP BY s.id"""

CLUSTER_SEARCH_RECALL = f"""
WITH {_SHELVED_CTE}
SELECT cluster_shelf, count(DISTINCT s.id) AS n_seeds, count(wanted.id) AS n_wanted,
    count(found.id) AS n_found, n_found / nullif(n_wanted, 0) AS recall
FROM shelved s LEFT JOIN {nearest("shelved")} wanted ON wanted.seed_id = s.id
LEFT JOIN {nearest("shelved", among=SAME_SHELF)} found
    ON found.seed_id = s.id AND found.id = wanted.id
GROUP BY cluster_shelf"""

RECOMMENDATION_EXPOSURE = f"""
WITH {COMPLETE}
SELECT artists, count(*) AS n_songs, count(*) FILTER (times = 0) AS n_never_recommended,
    sum(times)::BIGINT AS n_recommendations, max(times) AS max_per_song
FROM (
    SELECT artists, count(seed_id) AS times
    FROM complete LEFT JOIN {nearest("complete")} USING (id) GROUP BY id, artists)
GROUP BY artists"""
