"""DuckDB query for the contents of the cluster folders after all updates are processed."""

from soundshelf.plans.inputs_sql import UPDATED_CTE

STREAM_CLUSTER_FOLDERS = f"""
WITH {UPDATED_CTE}
SELECT id, cluster_shelf, name, popularity, update_id
FROM updated WHERE cluster_shelf IS NOT NULL"""
