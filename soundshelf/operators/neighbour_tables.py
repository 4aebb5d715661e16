"""Build neighbour lists for all items: exact with incremental refresh, or approximate to a target recall."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.kernels.search import NeighbourConfig
from soundshelf.operators.joins import (
    anti_join,
    semi_join,
    split_by_bloom_filter,
    skew_join,
)
from soundshelf.operators.neighbours import SearchLimits, nearest_neighbours
from soundshelf.operators.sampling import sample_rows
from soundshelf.runtime import freeing_disk, eager_shuffle_cleanup, materialize

log = logging.getLogger(__name__)

# Search radius factors to try, in order, before falling back to an exact search.
RADIUS_FACTORS = (0.4, 0.55, 0.75)
RECALL_SAMPLE_SIZE = 1_000


def build_neighbour_lists(points: DataFrame, top_n: int) -> DataFrame:
    """Compute each point's ``neighbours``, keeping its ``vector`` for incremental refreshes."""
    return _search_neighbours(points, points, top_n)


def refresh_neighbour_lists(
    existing: DataFrame, changes: DataFrame, top_n: int
) -> DataFrame:
    """Incrementally update the output of :func:`build_neighbour_lists` to match a full rebuild.

    Only upserted points, and points with an updated or deleted neighbour, are searched against the
    full catalog. Any other list can only gain upserted points, so it is merged with the results of
    a search against the upserts alone.

    Args:
        changes: One row per ``id`` with its new ``vector``, or null if the point was deleted.
    """
    changes = materialize(changes)
    old_vectors, _ = split_by_bloom_filter(
        existing.selectExpr("id", "vector AS old_vector"), changes.select("id")
    )
    changed = materialize(
        changes.join(old_vectors, "id", "left")
        .filter(~F.col("vector").eqNullSafe(F.col("old_vector")))
        .select("id", "vector")
    )
    upserts = changed.filter(F.col("vector").isNotNull())
    changed_ids = changed.select("id")
    edges = existing.select(
        F.col("id").alias("owner"), F.explode("neighbours.id").alias("id")
    )
    stale_edges = skew_join(
        split_by_bloom_filter(edges, changed_ids)[0],
        changed_ids,
        "id",
        spread_by="owner",
        how="left_semi",
    )
    stale_ids = materialize(changed_ids.union(stale_edges.select("owner")).distinct())

    all_points = materialize(
        anti_join(existing.select("id", "vector"), changed_ids).union(upserts)
    )
    rebuilt = _search_neighbours(
        materialize(semi_join(all_points, stale_ids)), all_points, top_n
    )
    valid_lists = anti_join(
        existing.selectExpr("id", "vector", "neighbours AS had"), stale_ids
    )
    upsert_matches = _search_neighbours(valid_lists, upserts, top_n)
    merged = F.slice(F.sort_array(F.concat("had", "neighbours")), 1, top_n)
    return rebuilt.unionByName(
        upsert_matches.select("id", "vector", merged.alias("neighbours"))
    )


def diff_points(existing: DataFrame, target: DataFrame) -> DataFrame:
    """Return the changes from ``existing`` to ``target``, for :func:`refresh_neighbour_lists`."""
    joined = existing.selectExpr("id", "vector AS had").join(target, "id", "full")
    return joined.filter("had IS DISTINCT FROM vector").select("id", "vector")


def _search_neighbours(
    seeds: DataFrame, candidates: DataFrame, top_n: int
) -> DataFrame:
    return nearest_neighbours(
        seeds, candidates, NeighbourConfig(top_n), keep_vector=True
    )


def build_approx_neighbour_lists(
    points: DataFrame, top_n: int, recall: float
) -> DataFrame:
    """Compute each point's approximate ``neighbours`` with at least the given ``recall``.

    The search skips cells that barely overlap a point's search radius. The loss in recall depends
    on the data, so the radius factor is tuned against exact results for a sample: the smallest
    factor that meets the target with a margin of three standard errors is used. All points are then
    searched once. Reported distances are always exact.
    """
    with freeing_disk(points.sparkSession):
        radius_factor = _tune_radius_factor(points, top_n, recall)
    with eager_shuffle_cleanup(points.sparkSession):
        return nearest_neighbours(
            points, points, NeighbourConfig(top_n, reach=radius_factor)
        )


def _tune_radius_factor(points: DataFrame, top_n: int, recall: float) -> float:
    sample = materialize(sample_rows(points, RECALL_SAMPLE_SIZE))
    max_distance = F.array_max("neighbours.distance").alias("farthest")
    exact = nearest_neighbours(sample, points, NeighbourConfig(top_n), keep_vector=True)
    sample = materialize(exact.select("id", "vector", max_distance))
    hits = F.filter(
        "neighbours.distance", lambda distance: distance <= F.col("farthest")
    )
    row_recall = F.coalesce(
        F.try_divide(F.size(hits), F.size("neighbours")), F.lit(1.0)
    )
    # Don't broadcast the sample: it must use the same spatial partitioning as the full search.
    limits = SearchLimits(broadcast_seeds=0)

    def meets_recall_target(radius_factor: float) -> bool:
        with freeing_disk(points.sparkSession):
            approx = nearest_neighbours(
                sample,
                points,
                NeighbourConfig(top_n, reach=radius_factor),
                limits=limits,
            )
            count, mean, stddev = approx.agg(
                F.count("*"), F.avg(row_recall), F.stddev_pop(row_recall)
            ).first()
        log.info(
            "reach %s finds a share of %s of the true neighbours", radius_factor, mean
        )
        return count == 0 or mean - 3 * stddev / math.sqrt(count) >= recall

    return next(filter(meets_recall_target, RADIUS_FACTORS), 1.0)
