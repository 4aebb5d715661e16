"""DuckDB reference queries for the cluster reports that do not require PCA."""

from soundshelf.plans.inputs_sql import (
    STANDARDIZED_CTE,
    box_plot_stats,
    format_each,
    euclidean_distance,
    unpivot_features,
)
from soundshelf.schema import MODEL_FEATURES

CLUSTER_EXEMPLARS = f"""
WITH {STANDARDIZED_CTE},
centres AS (
    SELECT cluster_shelf, {format_each("avg({0}) AS {0}", MODEL_FEATURES)}
    FROM standardized GROUP BY cluster_shelf)
SELECT cluster_shelf,
    (row_number() OVER (PARTITION BY cluster_shelf ORDER BY round(distance, 9), id))::INT AS rank,
    id, name, artists, distance
FROM (
    SELECT s.*, {euclidean_distance()} AS distance FROM standardized s JOIN centres c USING (cluster_shelf))
QUALIFY rank <= 5"""

CLUSTER_FEATURE_BOXPLOTS = f"""
WITH shelved AS (SELECT DISTINCT * FROM songs WHERE cluster_shelf IS NOT NULL)
SELECT cluster_shelf, feature, n_values, mean, lower_whisker, q1, median, q3, upper_whisker,
    n_outliers
FROM {box_plot_stats(unpivot_features("shelved", MODEL_FEATURES, "cluster_shelf"), "cluster_shelf, feature")}"""
