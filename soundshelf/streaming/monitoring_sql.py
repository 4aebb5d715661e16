"""DuckDB queries for the daily monitoring metrics after all rows are processed."""

from soundshelf.plans.evaluation_sql import PRECISION_AT_K
from soundshelf.plans.inputs_sql import unpivot_features
from soundshelf.schema import MODEL_FEATURES

STREAM_FEATURE_DRIFT = f"""
WITH catalog AS (SELECT DISTINCT * FROM songs),
arrivals AS (SELECT DISTINCT * FROM song_updates WHERE NOT withdrawn),
baseline AS (
    SELECT feature, avg(value) AS m,
        CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS s
    FROM {unpivot_features("catalog", MODEL_FEATURES)} GROUP BY feature)
SELECT changed_at::DATE AS change_date, feature, count(*) AS n_values, avg(value) AS mean,
    min(value) AS min_value, max(value) AS max_value, (avg(value) - m) / s AS shift
FROM {unpivot_features("arrivals", MODEL_FEATURES, "changed_at")} LEFT JOIN baseline USING (feature)
WHERE value IS NOT NULL GROUP BY change_date, feature, m, s"""

STREAM_DAILY_PRECISION = f"""
SELECT listed_at::DATE AS list_date, origin, count(*) AS n_lists,
    count(precision_at_k) AS n_scored, avg(precision_at_k) AS mean_precision
FROM (SELECT DISTINCT list_id, listed_at, origin FROM pick_lists)
JOIN ({PRECISION_AT_K}) USING (list_id) GROUP BY list_date, origin"""
