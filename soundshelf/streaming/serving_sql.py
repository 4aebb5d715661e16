"""DuckDB reference query for the responses served once all requests have been processed."""

from soundshelf.plans.inputs_sql import IS_COMPLETE
from soundshelf.plans.recommendation_sql import RECOMMEND_IN_CLUSTER

STREAM_RECOMMENDATIONS = f"""
SELECT DISTINCT request_id, song_id, CASE
    WHEN id IS NULL THEN 'unknown' WHEN NOT {IS_COMPLETE} THEN 'incomplete'
    WHEN cluster_shelf IS NULL THEN 'no_cluster' ELSE 'ok' END AS status,
    coalesce(ids, []) AS recommended
FROM song_requests LEFT JOIN songs ON id = song_id
LEFT JOIN (
    SELECT seed_id, list(id ORDER BY rank) AS ids FROM ({RECOMMEND_IN_CLUSTER}) GROUP BY seed_id)
    ON seed_id = song_id
WHERE song_id IS NOT NULL"""
