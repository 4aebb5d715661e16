"""DuckDB reference queries for the exploration jobs."""

from soundshelf.plans.inputs_sql import (
    DECADE,
    FINITE_OR_NULL,
    IS_COMPLETE,
    format_each,
    unpivot_features,
    prepared,
)
from soundshelf.schema import (
    AUDIO_FEATURES,
    CORRELATED_FEATURES,
    GENRE_FEATURES,
    MODEL_FEATURES,
    SONG_TYPES,
    TRACK_FEATURES,
    TREND_FEATURES,
)

_AUDIO_TYPES = dict.fromkeys(AUDIO_FEATURES, "double")
_TABLE_TYPES = {
    "songs": {**SONG_TYPES, "cluster_shelf": "int"},
    "year_profiles": {"year": "bigint", **_AUDIO_TYPES},
    "genre_profiles": {"genres": "string", "popularity": "double", **_AUDIO_TYPES},
}

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, '{name}' AS column_name, {position} AS column_number,
        '{dtype}' AS data_type, count(*) AS n_rows,
        count(*) FILTER ({name} IS NULL OR {f"isnan({name})" if dtype == "double" else "false"})
            AS n_missing
    FROM {table}"""
    for table, schema in _TABLE_TYPES.items()
    for position, (name, dtype) in enumerate(schema.items(), start=1)
)

SUMMARY_STATS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, '{name}' AS column_name, count(value) AS n_values,
        count(*) - count(value) AS n_missing, min(value) AS min_value,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, avg(value) AS mean,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {unpivot_features(table, [name])}"""
    for table, schema in _TABLE_TYPES.items()
    for name, dtype in schema.items()
    if dtype != "string"
)

_IF_MISSING = f"CASE WHEN ({FINITE_OR_NULL}) IS NULL THEN '{{0}}' END"
SONGS_MISSING_FEATURES = f"""
SELECT DISTINCT id,
    list_filter([{format_each(_IF_MISSING, MODEL_FEATURES)}], lambda f: f IS NOT NULL) AS missing_features
FROM songs WHERE NOT {IS_COMPLETE}"""

_PEARSON = """count(x + y) AS n_rows, CASE
    WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
        AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
    THEN corr(x, y) END AS correlation"""

CORRELATION_MATRIX = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, * FROM {prepared("songs", AUDIO_FEATURES)}
    UNION ALL BY NAME SELECT 0 AS n),
v AS {unpivot_features("numbered", [*CORRELATED_FEATURES, "popularity"], "n")}
SELECT var1, var2, {_PEARSON}
FROM v a(n, var1, x) JOIN v b(n, var2, y) USING (n) GROUP BY var1, var2"""

EXPLORE_CATALOG = f"""
SELECT var1 AS feature, correlation,
    (row_number() OVER (ORDER BY round(abs(correlation), 12) DESC NULLS LAST, var1))::INT AS rank
FROM ({CORRELATION_MATRIX}) WHERE var2 = 'popularity' AND var1 <> var2"""

POPULARITY_CORRELATIONS_BY_DECADE = f"""
SELECT {DECADE} AS decade, feature, {_PEARSON}
FROM {unpivot_features("songs", TRACK_FEATURES, "year, popularity")} v(year, y, feature, x)
WHERE year IS NOT NULL GROUP BY decade, feature"""

COUNT_BY_DECADE = (
    f"SELECT {DECADE} AS decade, count(*) AS n_songs FROM songs GROUP BY decade"
)

FEATURE_TRENDS = f"""
WITH years AS {prepared("year_profiles", TREND_FEATURES)}
SELECT * FROM {unpivot_features("years", TREND_FEATURES, "year")}"""

TOP_GENRE_FEATURES = f"""
WITH top AS (
    SELECT *, (row_number() OVER (
        ORDER BY if(isnan(popularity), NULL, popularity) DESC NULLS LAST, genres))::INT AS rank
    FROM {prepared("genre_profiles", GENRE_FEATURES)} QUALIFY rank <= 10)
SELECT * FROM {unpivot_features("top", GENRE_FEATURES, "rank, genres, popularity")}"""

YEARLY_MEANS_AGAINST_PROFILES = f"""
SELECT year, feature, coalesce(n_values, 0) AS n_values, song_mean, value AS profile_value,
    song_mean - value AS difference
FROM (
    SELECT year, feature, count(value) AS n_values, avg(value) AS song_mean
    FROM {unpivot_features("songs", AUDIO_FEATURES, "year")} WHERE year IS NOT NULL GROUP BY year, feature)
FULL JOIN {unpivot_features("year_profiles", AUDIO_FEATURES, "year")} USING (year, feature)"""
