"""Precision@K, where a song is relevant if its popularity is close to that of the input song."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.functions.numeric import scaled_tolerance_bounds, is_within_tolerance
from soundshelf.operators.joins import split_by_bloom_filter, skew_join
from soundshelf.operators.ordering import with_running_totals

TOLERANCE_PERCENT = 10


def relevant_fraction(
    popularities: Column,
    input_popularity: Column,
    percent: Column | float = TOLERANCE_PERCENT,
) -> Column:
    """Return the fraction of ``popularities`` within ``percent`` of the input's, or 0 if empty."""
    relevant = F.filter(
        popularities, lambda x: is_within_tolerance(x, input_popularity, percent)
    )
    return F.coalesce(F.try_divide(F.size(relevant), F.size(popularities)), F.lit(0.0))


def neighbour_precision(percent: float = TOLERANCE_PERCENT) -> Column:
    """Compute precision for a ``nearest_neighbours`` row. Both sides must have ``popularity``."""
    return relevant_fraction(
        F.col("neighbours.popularity"), F.col("popularity"), percent
    )


def score_by_id(
    lists: DataFrame,
    songs: DataFrame,
    percent: float = TOLERANCE_PERCENT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute Precision@K for lists of recommended song ids.

    Precision is null if the input song is unknown, 0 if no recommendation is in the catalog, and
    null if any popularity involved is null.

    Args:
        lists: A unique ``list_id``, ``input_song_id``, and ``picks``, structs with an ``id``.
        songs: A unique ``id`` and ``popularity``.

    Returns:
        ``list_id``, the ``keep`` columns, the ``matched`` song count and ``precision_at_k``.
    """
    pick_ids = F.array_distinct(F.array_compact(F.coalesce("picks.id", F.array())))
    # Prepend the input song to the same array so the catalog is joined only once.
    exploded_ids = F.posexplode(F.concat(F.array("input_song_id"), pick_ids)).alias(
        "place", "id"
    )
    catalog = songs.select("id", "popularity", F.lit(True).alias("known"))
    joined = skew_join(
        lists.select("list_id", *keep, exploded_ids), catalog, "id", "list_id", "left"
    )

    is_input = F.col("place") == 0
    aggregated = joined.groupBy("list_id", *keep).agg(
        F.count_if(is_input & F.col("known")).alias("inputs"),
        F.count_if(~is_input & F.col("known")).alias("matched"),
        F.max(F.when(is_input, F.col("popularity"))).alias("own"),
        F.collect_list(F.when(~is_input, F.col("popularity"))).alias("others"),
    )
    all_have_popularity = F.col("own").isNotNull() & (
        F.size("others") == F.col("matched")
    )
    is_scorable = (F.col("inputs") > 0) & (
        (F.col("matched") == 0) | all_have_popularity
    )
    precision = F.when(
        is_scorable, relevant_fraction(F.col("others"), F.col("own"), percent)
    )
    return aggregated.select(
        "list_id", *keep, "matched", precision.alias("precision_at_k")
    )


def score_by_name(
    lists: DataFrame, songs: DataFrame, percent: float = TOLERANCE_PERCENT
) -> DataFrame:
    """Compute Precision@K for lists of titles, over all songs with a matching title.

    Songs are pre-aggregated by title and popularity, so a title shared by millions of songs costs
    no more than a rare one.

    Args:
        lists: A unique key as first column, the input song's ``popularity``, and the array
            ``names``. All columns except ``popularity`` and ``names`` are passed through.
        songs: ``name`` and ``popularity``, one row per song.

    Returns:
        The pass-through columns, the ``matched`` and ``relevant`` counts, and ``precision_at_k``,
        which is null if nothing matches or any popularity involved is null.
    """
    group_cols = [name for name in lists.columns if name not in ("popularity", "names")]
    titles = lists.select(
        *group_cols, "popularity", F.explode_outer(F.array_distinct("names"))
    )
    candidates, _ = split_by_bloom_filter(
        songs, titles.select(F.col("col").alias("name"))
    )
    song_counts = candidates.groupBy("name", F.col("popularity").alias("other")).count()
    joined = skew_join(
        titles.withColumnRenamed("col", "name"),
        song_counts,
        "name",
        group_cols[0],
        "left",
    )

    is_relevant = is_within_tolerance(F.col("other"), F.col("popularity"), percent)
    count = F.coalesce("count", F.lit(0))
    totals = joined.groupBy(*group_cols).agg(
        F.sum(count).alias("matched"),
        F.sum(F.when(is_relevant, count).otherwise(0)).alias("relevant"),
        F.sum(F.when(is_relevant.isNull(), count).otherwise(0)).alias("unrated"),
    )
    precision = F.when(F.col("unrated") == 0, F.try_divide("relevant", "matched"))
    return totals.select(
        *group_cols, "matched", "relevant", precision.alias("precision_at_k")
    )


def count_relevant_candidates(
    songs: DataFrame, label: str, percent: float = TOLERANCE_PERCENT
) -> DataFrame:
    """Compute ``n_candidates`` (other songs) and ``n_relevant`` per cluster and popularity.

    Avoids a self-join by sorting the bounds of each tolerance range together with the cluster's
    popularity counts. The difference between the running totals at the two bounds is the number
    of songs in range.
    """
    counts = songs.groupBy(label, "popularity").count()
    low, high = scaled_tolerance_bounds(F.col("popularity"), percent)
    zero = F.lit(0).cast("bigint")
    events = [(low, zero), (F.col("popularity") * 100.0, F.col("count")), (high, zero)]
    structs = [
        F.struct(position.alias("at"), F.lit(kind).alias("kind"), n.alias("n"))
        for kind, (position, n) in enumerate(events, start=-1)
    ]
    sweep_events = counts.select(label, "popularity", F.inline(F.array(*structs)))
    totals = with_running_totals(
        sweep_events, [label], ["at", "kind", "popularity"], F.col("n")
    )
    n_in_range = F.sum(F.col("kind") * F.col("before"))
    return totals.groupBy(label, "popularity").agg(
        (F.max("total") - 1).alias("n_candidates"),
        F.greatest(n_in_range - 1, zero).alias("n_relevant"),
    )
