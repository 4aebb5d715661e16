"""DuckDB reference queries for the preparation jobs."""

from soundshelf.plans.inputs_sql import (
    DECADE,
    box_plot_stats,
    capped,
    format_each,
    nullify_non_finite,
    unpivot_features,
    prepared,
    scaled,
)
from soundshelf.schema import AUDIO_FEATURES, MODEL_FEATURES

_AUDIO_COLUMNS = format_each("{0}", AUDIO_FEATURES)

PREPARE_CATALOG = f"""
SELECT 'songs' AS source, id AS item, {_AUDIO_COLUMNS}, {DECADE} AS decade
FROM {prepared("songs", AUDIO_FEATURES)}
UNION ALL SELECT 'year_profiles', year::VARCHAR, {_AUDIO_COLUMNS}, NULL
FROM {prepared("year_profiles", AUDIO_FEATURES)}
UNION ALL SELECT 'genre_profiles', genres, {_AUDIO_COLUMNS}, NULL
FROM {prepared("genre_profiles", AUDIO_FEATURES)}"""

MINMAX_NORMALIZE = f"SELECT id, {_AUDIO_COLUMNS} FROM {scaled('songs', AUDIO_FEATURES)}"

CAP_OUTLIERS = f"SELECT id, {_AUDIO_COLUMNS} FROM {capped('songs', AUDIO_FEATURES)}"

_ZSCORE = """CASE WHEN min({0}) OVER () < max({0}) OVER ()
    THEN ({0} - avg({0}) OVER ()) / stddev_samp({0}) OVER () END AS {0}"""
ZSCORE_FEATURES = f"""
SELECT id, {format_each(_ZSCORE, MODEL_FEATURES)} FROM {nullify_non_finite("songs", MODEL_FEATURES)}"""

OUTLIER_FENCES = f"""
SELECT feature, p05, q1, q3, p95, iqr, lower_fence, upper_fence,
    coalesce(n_low, 0) AS n_low, coalesce(n_high, 0) AS n_high
FROM unnest({list(AUDIO_FEATURES)}) features(feature)
LEFT JOIN {box_plot_stats(unpivot_features("songs", AUDIO_FEATURES), "feature")} USING (feature)"""

TEMPO_BEFORE_AFTER = f"""
SELECT id, 'Original' AS type, tempo AS value FROM {scaled("songs", ["tempo"])}
UNION ALL SELECT id, 'Capped', tempo FROM {prepared("songs", ["tempo"])}"""

CAPPING_BOXPLOT = f"""
SELECT type, n_values, lower_whisker, q1, median, q3, upper_whisker, n_outliers
FROM {box_plot_stats(f"({TEMPO_BEFORE_AFTER})", "type")}"""

CAPPING_DENSITY = f"""
WITH v AS (SELECT type, value FROM ({TEMPO_BEFORE_AFTER}) WHERE value IS NOT NULL),
spread AS (
    SELECT type, count(*) AS n, abs(min(value)) AS magnitude,
        CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS sd,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM v GROUP BY type),
grid AS (
    SELECT type, point::INT AS point, point / 511 AS x, 0.9 * pow(n, -0.2) *
        coalesce(nullif(least(sd, iqr / 1.34), 0), sd, nullif(magnitude, 0), 1) AS bandwidth
    FROM spread, range(512) points(point))
SELECT type, point, x, bandwidth, CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density
FROM (
    SELECT type, point, x, bandwidth,
        avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
    FROM grid JOIN v USING (type) GROUP BY type, point, x, bandwidth)"""
