"""Item-to-item cosine similarity based on co-occurrence in lists.

Short lists are exploded into item pairs, which are partially aggregated on the map side. Long
lists are pruned instead: items with the same long lists and the same total list count are equally
similar to any seed that shares no short list with them. Only the lowest few ids of each such
equivalence class are therefore paired with a long list's members, and the result is still exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.operators.joins import join_figures, skew_join
from soundshelf.operators.ordering import top_n_per_group
from soundshelf.operators.recommend import TIE_DECIMALS, TOP_N
from soundshelf.runtime import materialize, materialize_with_count, shuffle_tasks

LONG_LIST = 500
_PAIR = ["seed_id", "seed_lists", "id", "n_lists"]


def top_cooccurring_items(
    members: DataFrame, top_n: int = TOP_N, long_list: int = LONG_LIST
) -> DataFrame:
    """Return the ``top_n`` most similar co-occurring items for each item.

    Similarity is the number of lists containing both items divided by the geometric mean of their
    individual list counts. Ties go to the smaller id.

    Args:
        members: Distinct rows of ``list_id`` and ``id``.
        long_list: Maximum list size to collect into a single row. Affects only the query plan.

    Returns:
        A DataFrame with ``seed_id``, ``rank``, ``id``, ``n_together`` and ``similarity``.
    """
    members = materialize(members.select("list_id", "id"))
    list_counts = members.groupBy("id").agg(F.count("*").alias("n_lists"))
    sizes = members.groupBy("list_id").count()
    long_lists, n_long = materialize_with_count(
        sizes.filter(F.col("count") > long_list).select("list_id")
    )
    enriched = join_figures(members, list_counts, "id", spread_by="list_id")
    if n_long:
        short_pairs = _count_cooccurrences(
            join_figures(enriched, long_lists, "list_id", "id", "left_anti")
        )
        pairs = _add_long_list_cooccurrences(
            short_pairs, join_figures(enriched, long_lists, "list_id", "id"), top_n
        )
    else:
        pairs = _count_cooccurrences(enriched)
    similarity = F.expr("n_together / sqrt(double(seed_lists) * n_lists)")
    order = [F.round("similarity", TIE_DECIMALS).desc(), "id"]
    ranked = top_n_per_group(
        pairs.withColumn("similarity", similarity), ["seed_id"], order, top_n
    )
    return ranked.select("seed_id", "rank", "id", "n_together", "similarity")


def _count_cooccurrences(members: DataFrame) -> DataFrame:
    by_list = members.repartition(
        shuffle_tasks(members.sparkSession), "list_id"
    ).groupBy("list_id")
    lists = by_list.agg(F.collect_list(F.struct("id", "n_lists")).alias("all"))
    seeds = lists.select(F.inline("all").alias("seed_id", "seed_lists"), "all")
    pairs = seeds.select("seed_id", "seed_lists", F.inline("all")).filter(
        "seed_id != id"
    )
    return pairs.groupBy(*_PAIR).agg(F.count("*").alias("n_together"))


def _add_long_list_cooccurrences(
    pairs: DataFrame, members: DataFrame, top_n: int
) -> DataFrame:
    """Add top-N candidates that share only long lists, then add long-list counts to all pairs."""
    long_lists = F.sort_array(F.collect_list("list_id")).alias("long")
    profiles = materialize(members.groupBy("id", "n_lists").agg(long_lists))
    # Keep top_n + 1 items per equivalence class, since one of them may be the seed itself.
    representatives = top_n_per_group(profiles, ["long", "n_lists"], ["id"], top_n + 1)
    candidates, seeds = (
        df.select(F.explode("long").alias("list_id"), "id", "n_lists")
        for df in (representatives, profiles)
    )
    long_pairs = skew_join(
        seeds.toDF("list_id", *_PAIR[:2]), candidates, "list_id", spread_by="seed_id"
    )
    all_pairs = pairs.union(long_pairs.filter("seed_id != id").select(*_PAIR, F.lit(0)))
    all_pairs = materialize(
        all_pairs.groupBy(*_PAIR).agg(F.sum("n_together").alias("n_together"))
    )

    seed_profiles = profiles.selectExpr("id AS seed_id", "long AS seed_long")
    all_pairs = materialize(
        skew_join(all_pairs, seed_profiles, "seed_id", "id", "left")
    )
    all_pairs = skew_join(all_pairs, profiles.drop("n_lists"), "id", "seed_id", "left")
    n_shared_long = F.coalesce(
        F.array_size(F.array_intersect("seed_long", "long")), F.lit(0)
    )
    return all_pairs.select(
        *_PAIR, (F.col("n_together") + n_shared_long).alias("n_together")
    )
