"""Point-in-time recommendations, using the catalog as of each request's timestamp.

Time is indexed by *ticks*, one per distinct request time, and ticks are grouped into nested
*periods*, as in a segment tree. A request falls in one period per level. Each version of a song is
indexed under the few periods that cover its validity interval, so a song that never changes is
indexed once, under the root period. The catalog as of a request is then the union of the request's
periods, and one neighbour search within periods serves all requests, with no snapshot per request.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundshelf.functions.numeric import all_finite
from soundshelf.functions.vectors import feature_vector
from soundshelf.kernels.search import NeighbourConfig
from soundshelf.operators.joins import (
    join_figures,
    filter_by_keys,
    split_by_bloom_filter,
    skew_join,
)
from soundshelf.operators.neighbours import nearest_neighbours
from soundshelf.operators.ordering import with_running_totals, top_n_per_group
from soundshelf.runtime import materialize
from soundshelf.schema import MODEL_FEATURES, require_columns

FAN_OUT = 8
TICKS_PER_SLICE = 2**16


def recommend_point_in_time(
    requests: DataFrame, songs: DataFrame, updates: DataFrame, label: str, top_n: int
) -> DataFrame:
    """Return each request's ``request_id``, ``song_id``, ``status`` and ``recommended`` ids.

    A request sees every update with ``changed_at <= requested_at``. Status values are as in
    :func:`~.recommend.by_id`. Requests must be unique; songs and updates may contain duplicates.
    """
    for name, df in (("songs", songs), ("song_updates", updates)):
        require_columns(df, ["id", label, *MODEL_FEATURES], name)
    vector = F.when(all_finite(MODEL_FEATURES), feature_vector(MODEL_FEATURES)).alias(
        "vector"
    )
    changes = updates.select(
        "id", "changed_at", "update_id", "withdrawn", label, vector
    )
    indexed_requests, changes, n_ticks = _with_ticks(requests, changes)
    levels = next(level for level in count() if FAN_OUT**level >= n_ticks)

    intervals = _build_validity_intervals(
        songs.select("id", label, vector), changes, FAN_OUT**levels
    )
    versions = intervals.withColumn("period", F.explode(_covering_periods(levels)))
    versions = materialize(versions.select(_key("id"), "period", label, "vector"))
    periods = (
        _period_id(F.expr(f"tick div {FAN_OUT**n}"), n, levels)
        for n in range(levels + 1)
    )
    probes = indexed_requests.withColumn("period", F.explode(F.array(*periods)))
    probes = materialize(probes.select("request_id", "period", _key("song_id")))

    # At most one of a request's periods has a version of its song. Use it to query all of them.
    requested_versions = filter_by_keys(versions.drop("period"), probes.select("id"))
    matched = skew_join(probes, requested_versions, "id", spread_by="request_id")
    matched = materialize(
        matched.select("request_id", label, "vector", F.col("id").alias("state"))
    )
    queries = probes.join(matched.dropna(), "request_id")
    queries = materialize(queries.withColumn("id", _key("state")))
    neighbour_lists = _find_neighbours_per_period(queries, versions, label, top_n + 1)
    without_self = F.filter(
        "neighbours", lambda neighbour: neighbour["id"] != F.col("state")
    )
    top_neighbours = F.slice(
        F.sort_array(
            F.flatten(F.collect_list(F.transform(without_self, _to_song_struct)))
        ),
        1,
        top_n,
    )
    recommendations = (
        skew_join(
            queries.select("request_id", "id", "state"),
            neighbour_lists,
            "id",
            "request_id",
        )
        .groupBy("request_id")
        .agg(top_neighbours["id"].alias("recommended"))
    )

    status = (
        F.when(F.col("state").isNull(), "unknown")
        .when(F.col("vector").isNull(), "incomplete")
        .when(F.col(label).isNull(), "no_cluster")
        .otherwise("ok")
    )
    results = indexed_requests.join(matched, "request_id", "left").join(
        recommendations, "request_id", "left"
    )
    recommended = F.coalesce("recommended", F.array()).alias("recommended")
    return results.select("request_id", "song_id", status.alias("status"), recommended)


def _with_ticks(
    requests: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return both inputs with a ``tick`` column, and the total number of ticks.

    A row's tick is the number of distinct request times before its timestamp.
    """
    requests = materialize(requests.withColumnRenamed("requested_at", "at"))
    changes = changes.withColumnRenamed("changed_at", "at")
    event_times = requests.selectExpr("at", "1 AS asked").union(
        changes.selectExpr("at", "0")
    )
    distinct_times = event_times.groupBy("at").agg(F.max("asked").alias("asked"))
    timeline = materialize(
        with_running_totals(distinct_times, [], ["at"], F.col("asked"))
    )
    ticks = timeline.select("at", F.col("before").alias("tick"))
    return (
        join_figures(requests, ticks, "at", spread_by="request_id"),
        join_figures(changes, ticks, "at", spread_by="update_id"),
        timeline.agg(F.max("total")).first()[0] or 0,
    )


def _build_validity_intervals(
    songs: DataFrame, changes: DataFrame, end_tick: int
) -> DataFrame:
    """Return every version of every song with its validity interval, ``[tick, until)``.

    Windows are partitioned by song and time slice, so a frequently updated song causes no skew.
    """
    latest_first = [F.desc("at"), F.desc("update_id")]
    latest_changes = top_n_per_group(changes, ["id", "tick"], latest_first, 1)
    latest_changes = materialize(
        latest_changes.withColumn("slice", F.expr(f"tick div {TICKS_PER_SLICE}"))
    )
    first_ticks = latest_changes.groupBy("id", "slice").agg(
        F.min("tick").alias("first")
    )
    next_after_slice = F.lead("first", default=end_tick).over(
        Window.partitionBy("id").orderBy("slice")
    )
    next_in_slice = F.lead("tick").over(
        Window.partitionBy("id", "slice").orderBy("tick")
    )
    updated = latest_changes.join(
        first_ticks.withColumn("after_slice", next_after_slice), ["id", "slice"]
    )
    updated = updated.withColumn("until", F.coalesce(next_in_slice, "after_slice"))

    first_changes = first_ticks.groupBy("id").agg(F.min("first").alias("until"))
    maybe_changed, unchanged = (
        df.distinct()
        for df in split_by_bloom_filter(songs, latest_changes.select("id"))
    )
    initial = join_figures(
        maybe_changed, first_changes, "id", spread_by="id", how="left"
    )
    initial = initial.unionByName(unchanged, allowMissingColumns=True)
    initial = initial.withColumns(
        {"tick": F.lit(0), "until": F.coalesce("until", F.lit(end_tick))}
    )
    return initial.unionByName(
        updated.filter(~F.col("withdrawn")).select(initial.columns)
    )


def _period_id(index: Column, level: int, levels: int) -> Column:
    """Return the id of the period at ``index`` among those spanning ``FAN_OUT ** level`` ticks."""
    return index + FAN_OUT ** (levels - level)


def _covering_periods(levels: int) -> Column:
    """Return the minimal set of periods that exactly covers ``[tick, until)``."""

    def period_ids(start: Column, end: Column, level: int) -> Column:
        id_bounds = _period_id(start, level, levels), _period_id(end - 1, level, levels)
        return F.when(start < end, F.sequence(*id_bounds)).otherwise(F.array())

    def contained_range(level: int) -> tuple[Column, Column]:
        size = FAN_OUT**level
        return F.expr(f"(tick + {size - 1}) div {size}"), F.expr(f"until div {size}")

    id_arrays = []
    for level in range(levels + 1):
        (start, end), (parent_start, parent_end) = contained_range(
            level
        ), contained_range(level + 1)
        left_end = F.least(parent_start * FAN_OUT, end)
        id_arrays.append(period_ids(start, left_end, level))
        id_arrays.append(
            period_ids(F.greatest(parent_end * FAN_OUT, left_end), end, level)
        )
    return F.concat(*id_arrays)


def _key(id_col: str) -> Column:
    """Build a composite key of period and song id. Within a period, keys sort by song id."""
    return F.concat_ws(":", "period", id_col).alias("id")


def _to_song_struct(neighbour: Column) -> Column:
    key = neighbour["id"]
    return F.struct(
        neighbour["sort_key"], F.substr(key, F.instr(key, ":") + 1).alias("id")
    )


def _find_neighbours_per_period(
    queries: DataFrame, versions: DataFrame, label: str, top_n: int
) -> DataFrame:
    """For each query key, find the nearest song versions in the same period and cluster."""
    min_label, max_label = (
        value or 0 for value in queries.agg(F.min(label), F.max(label)).first()
    )
    scope = (
        F.col("period") * (max_label - min_label + 1) + F.col(label) - min_label
    ).alias("scope")
    seeds = materialize(queries.select("id", scope, "vector").distinct())
    eligible = versions.filter(
        F.col("vector").isNotNull() & F.col(label).between(min_label, max_label)
    )
    scoped = eligible.select("id", scope, "vector")
    candidates, _ = split_by_bloom_filter(scoped, seeds.select("scope"))
    config = NeighbourConfig(top_n, exclude_self=False)
    return nearest_neighbours(
        seeds, materialize(candidates), config, within="scope"
    ).drop("scope")
