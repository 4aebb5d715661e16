"""Test operators that avoid shuffle skew: running totals, salted joins and connected components."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from soundshelf.operators.components import connected_components
from soundshelf.operators.joins import (
    join_figures,
    filter_by_keys,
    measured_join,
    skew_join,
)
from soundshelf.operators.ordering import with_row_numbers, with_running_totals
from soundshelf.operators.sampling import draw_independent_samples, sample_rows
from soundshelf.runtime import core_count, create_small_df
from soundshelf.sources.tables import repartition_if_small, write_table
from tests.compare import assert_same_rows, explain_plan, collect_rows


@pytest.mark.parametrize(
    ("by", "slice_rows"), [(["kind"], 10_000), (["kind"], 40), ([], 40)]
)
def test_running_totals_continue_across_partitions(spark, by, slice_rows):
    rng = random.Random(0)
    rows = [
        (rng.choice(["big"] * 6 + ["small", None]), n, rng.randrange(4))
        for n in range(600)
    ]
    df = create_small_df(
        spark, rng.sample(rows, 600), "kind string, place int, n bigint"
    )
    expected = []
    for group_key in {row[0] for row in rows} if by else [None]:
        group = [row for row in rows if not by or row[0] == group_key]
        prefix_sums = list(accumulate((row[2] for row in group), initial=0))
        expected += [
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(group, prefix_sums)
        ]
    assert_same_rows(
        with_running_totals(df, by, ["place"], F.col("n"), slice_rows), expected
    )


def test_row_numbers_continue_across_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = (
        spark.range(900)
        .withColumn("kind", F.expr("if(id < 800, 'big', NULL)"))
        .repartition(5)
    )
    expected_by_kind = [
        (n, "big", n, 800) if n < 800 else (n, None, n - 800, 100) for n in range(900)
    ]
    assert_same_rows(with_row_numbers(df, ["kind"], ["id"]), expected_by_kind)
    expected_global = [(n, n, 900) for n in range(900)]
    assert_same_rows(with_row_numbers(df.drop("kind"), [], ["id"]), expected_global)


def test_single_file_table_is_repartitioned_only_if_small(spark, out):
    single_file_df = write_table(spark.range(10_000).coalesce(1), out, "numbers")
    assert repartition_if_small(single_file_df).rdd.getNumPartitions() == core_count(
        spark
    )
    assert "Exchange" not in explain_plan(
        repartition_if_small(single_file_df, split_bytes=10)
    )


@pytest.fixture
def lopsided(spark):
    skewed_key = F.expr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN 7 WHEN 2 THEN NULL ELSE id END"
    )
    right_rows = [
        (7, "hot"),
        (7, "also hot"),
        (11, "cold"),
        (None, "null"),
        (-1, "unused"),
    ]
    left_df = spark.range(4000).withColumn("key", skewed_key)
    return left_df, create_small_df(spark, right_rows, "key int, tag string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(lopsided, how):
    left_df, right_df = lopsided
    joined_df = skew_join(left_df, right_df, "key", "id", how, hot_rows=100)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))


@pytest.mark.parametrize(("limit", "broadcast"), [(5, True), (4, False)])
def test_join_broadcasts_only_within_row_limit(
    lopsided, spark_settings, limit, broadcast
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    left_df, right_df = lopsided
    joined_df = join_figures(left_df, right_df, "key", "id", broadcast_rows=limit)
    assert ("Broadcast" in explain_plan(joined_df)) == broadcast
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key")))


@pytest.mark.parametrize(("limit", "broadcast"), [(400, True), (300, False)])
def test_join_broadcasts_only_within_byte_limit(
    lopsided, spark_settings, limit, broadcast
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    left_df, right_df = lopsided
    joined_df = measured_join(
        left_df, right_df, "key", "id", "left", broadcast_bytes=limit
    )
    assert ("Broadcast" in explain_plan(joined_df)) == broadcast
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", "left")))


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_filter_by_keys_deduplicates_with_or_without_broadcast(spark, broadcast_bytes):
    songs = [("a", "Hit")] * 3 + [("b", "Hit"), ("c", ""), ("d", None), ("e", "hit")]
    songs_df = create_small_df(spark, songs, "id string, name string")
    keys_df = create_small_df(spark, zip(["Hit", "Hit", "", None]), "name string")
    assert_same_rows(
        filter_by_keys(songs_df, keys_df, broadcast_bytes).select("id"), zip("abc")
    )


def test_filter_by_keys_supports_non_string_keys(spark):
    assert_same_rows(filter_by_keys(spark.range(9), spark.range(7, 20)), [(7,), (8,)])


def test_salted_join_spreads_hot_keys_across_partitions(lopsided, spark_settings):
    spark_settings({"spark.sql.adaptive.enabled": False})
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined_df = skew_join(*lopsided, "key", "id", "left", hot_rows=100)
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert {
        key for key, n_partitions in partition_counts_df.collect() if n_partitions > 1
    } == {7, None}


@pytest.mark.parametrize("edges_per_task", [100_000, 400])
def test_connected_components_of_long_chains_and_star_graph(spark, edges_per_task):
    chain_edges = [(n, n + 1) for n in range(1499) if n % 500 != 499]
    edges = chain_edges + [(n, 2000) for n in range(2001, 2500)] + [(3000, 3000)]
    random.Random(1).shuffle(edges)
    components_df = connected_components(
        create_small_df(spark, edges, "src long, dst long"), edges_per_task
    )
    actual = collect_rows(components_df)
    assert sorted(node for node, _ in actual) == [
        *range(1500),
        *range(2000, 2500),
        3000,
    ]
    assert all(node // 500 == root // 500 for node, root in actual)
    assert len({root for _, root in actual}) == 5


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(20_000)
    sample = set(collect_rows(sample_rows(df, 300)))
    assert len(sample) == 300
    assert sample == set(collect_rows(sample_rows(df.repartition(13), 300)))
    assert len(sample & set(collect_rows(sample_rows(df, 300, seed=1)))) < 30
    assert sample_rows(df.limit(7), 300).count() == 7


def test_independent_samples_have_requested_size_and_low_overlap(spark):
    sampled_rows = collect_rows(
        draw_independent_samples(spark.range(20_000), 500, [2, 3], 20_000)
    )
    first, second = (
        {id_ for id_, sample_id in sampled_rows if sample_id == target_id}
        for target_id in (2, 3)
    )
    assert len(first) == len(second) == 500 and len(first & second) < 50
