"""Test that every nearest-neighbour join strategy matches the brute-force result."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from soundshelf.kernels.cells import Cells
from soundshelf.kernels.search import NeighbourConfig, find_candidate_pairs
from soundshelf.operators import grid, neighbours
from soundshelf.operators.neighbour_tables import (
    build_approx_neighbour_lists,
    build_neighbour_lists,
    refresh_neighbour_lists,
)
from soundshelf.operators.neighbours import (
    SearchLimits,
    nearest_neighbours,
    explode_neighbours,
)
from soundshelf.operators.ranks import compute_neighbour_ranks
from soundshelf.operators.space import GROUP, partition_space
from soundshelf.runtime import materialize, create_small_df
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows

POINT_SCHEMA = "id bigint, shelf int, vector array<double>"
NO_BROADCAST_LIMITS = SearchLimits(
    broadcast_seeds=0, broadcast_candidates=0, task_rows=100
)


def make_skewed_points(n: int, seed: int = 0) -> list[tuple]:
    """Generate skewed points on a coarse grid.

    A third of the rows share one vector. Includes very small groups and null group keys.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.integers(0, 12, (n, 3)) * [100.0, 1.0, 20.0]
    shelves = rng.choice([1, 1, 1, 2, 3], n).tolist()
    vectors[: n // 3], shelves[: n // 3] = vectors[0], [1] * (n // 3)
    shelves[-6:] = [7, 7, 7, 8, None, None]
    return list(zip(rng.permutation(n).tolist(), shelves, vectors.tolist()))


def pairs(neighbours_df):
    return explode_neighbours(neighbours_df).select("seed_id", "rank", "id", "distance")


@pytest.mark.parametrize(
    ("limits", "n_seeds"),
    [
        pytest.param(SearchLimits(task_rows=100), 1400, id="broadcast candidates"),
        pytest.param(
            NO_BROADCAST_LIMITS._replace(broadcast_seeds=1100),
            1100,
            id="broadcast seeds",
        ),
        pytest.param(
            SearchLimits(broadcast_bytes=100, task_rows=100), 1200, id="cells"
        ),
        pytest.param(NO_BROADCAST_LIMITS, 1500, id="cells, self-join"),
    ],
)
def test_every_plan_is_exact(spark, limits, n_seeds):
    rows = make_skewed_points(1500)
    seeds_df = create_small_df(spark, rows[-n_seeds:], POINT_SCHEMA)
    with_duplicates_df = create_small_df(
        spark, rows + rows[::3] + [min(rows[:500])] * 700, POINT_SCHEMA
    )
    candidates_df = seeds_df if n_seeds == len(rows) else with_duplicates_df
    neighbours_df = materialize(
        nearest_neighbours(seeds_df, candidates_df, within="shelf", limits=limits)
    )
    assert_same_rows(
        pairs(neighbours_df), brute_force.neighbours(rows[-n_seeds:], rows, 5)
    )
    assert neighbours_df.count() == n_seeds - 2


@pytest.mark.parametrize("n_seeds", [1200, 1500])
def test_grid_plan_is_exact_across_multiple_stripes(spark, monkeypatch, n_seeds):
    monkeypatch.setattr(grid, "STRIPE_BLOCKS", 4)
    monkeypatch.setattr(neighbours, "_NARROW", 0)
    monkeypatch.setattr(neighbours, "_cuts_prune", lambda *args: False)
    test_every_plan_is_exact(spark, NO_BROADCAST_LIMITS, n_seeds)


def test_structured_high_dimensional_vectors_use_cell_plan(spark, monkeypatch):
    monkeypatch.delattr(neighbours, "on_grid")
    vectors = np.random.default_rng(0).normal(size=(1200, 20)) * [1000, *[1] * 19]
    rows = [(i, 1, vector) for i, vector in enumerate(vectors.tolist())]
    points_df = create_small_df(spark, rows, POINT_SCHEMA)
    neighbours_df = nearest_neighbours(
        points_df, points_df, limits=NO_BROADCAST_LIMITS
    ).filter("id < 99")
    assert_same_rows(pairs(neighbours_df), brute_force.neighbours(rows[:99], rows, 5))


def test_ranks_are_counted_across_blocks_and_stripes(spark, monkeypatch):
    monkeypatch.setattr(grid, "STRIPE_BLOCKS", 2)
    rows = make_skewed_points(2400)
    points_by_id = {id_: (shelf, vector) for id_, shelf, vector in rows}
    expected_ranks = brute_force.neighbours(rows[::150], rows, len(rows))[::17]
    query_rows = [
        (seed, *points_by_id[seed], target, points_by_id[target][1])
        for seed, _, target, _ in expected_ranks
    ]
    seed_schema = "seed_id long, shelf int, seed_vector array<double>"
    queries_df = create_small_df(
        spark, query_rows, f"{seed_schema}, target_id long, target_vector array<double>"
    )
    ranks_df = compute_neighbour_ranks(
        queries_df, create_small_df(spark, rows, POINT_SCHEMA), "shelf", block_rows=600
    )
    assert_same_rows(
        ranks_df, [(seed, target, rank) for seed, rank, target, _ in expected_ranks]
    )


def test_groups_may_differ_in_vector_length(spark):
    rng = np.random.default_rng(1)
    lengths = rng.choice([2, 5, 150], 900).tolist()
    rows = [
        (i, length, rng.normal(size=length).tolist())
        for i, length in enumerate(lengths)
    ]
    points_df = create_small_df(spark, rows, POINT_SCHEMA)
    neighbours_df = nearest_neighbours(
        points_df, points_df, NeighbourConfig(3), "shelf", limits=NO_BROADCAST_LIMITS
    )
    assert_same_rows(pairs(neighbours_df), brute_force.neighbours(rows, rows, 3))


def test_seeds_of_a_group_without_candidates_get_empty_lists(spark):
    points_df = create_small_df(spark, make_skewed_points(600), POINT_SCHEMA)
    seeds_df = create_small_df(spark, [(-1, 55, [0.0, 0.0, 0.0])], POINT_SCHEMA)
    for candidates_df, limits in (
        (points_df, NO_BROADCAST_LIMITS),
        (points_df.limit(0), SearchLimits()),
    ):
        neighbours_df = nearest_neighbours(
            seeds_df, candidates_df, within="shelf", limits=limits
        )
        assert collect_rows(neighbours_df) == [(-1, 55, [])]


def test_distances_equal_after_rounding_are_tied(spark):
    points_df = create_small_df(
        spark, [(0, 1, [0.0]), (1, 1, [1 + 1e-11]), (2, 1, [-1.0])], POINT_SCHEMA
    )
    for decimals, expected_id in ((None, 2), (9, 1)):
        neighbours_df = nearest_neighbours(
            points_df.filter("id = 0"), points_df, NeighbourConfig(1, decimals)
        )
        assert explode_neighbours(neighbours_df).first().id == expected_id


def test_invalid_arguments_raise_descriptive_errors(spark):
    points_df = create_small_df(
        spark, [("a", "x", [0.0])], "id string, kind string, vector array<double>"
    )
    with pytest.raises(ValueError, match="kind must be an integer"):
        nearest_neighbours(points_df, points_df, within="kind")
    with pytest.raises(ValueError, match="vector"):
        nearest_neighbours(points_df.drop("vector"), points_df)
    with pytest.raises(ValueError, match="top_n"):
        nearest_neighbours(points_df, points_df, NeighbourConfig(0))


def test_multilevel_partitioning_produces_balanced_cells(spark):
    vector = F.array(F.exp(3 * F.randn(1)), F.randn(2))
    points_df = spark.range(60_000).select(
        (F.col("id") % 3 == 0).cast("long").alias(GROUP), vector
    )
    points_df = materialize(points_df.toDF(GROUP, "vector"))
    space = partition_space(points_df, 60_000, width=2, cell_rows=500, fan_out=6)
    sizes = [
        size for _, size in points_df.groupBy(space.place().cell).count().collect()
    ]
    assert max(sizes) < 2 * 500 and len(sizes) < 3 * 60_000 / 500


def test_incremental_refresh_matches_full_rebuild(spark):
    initial_vectors = {id_: vector for id_, _, vector in make_skewed_points(400)}
    changes = {id_ * 7: vector for id_, _, vector in make_skewed_points(80, seed=5)}
    changes |= dict.fromkeys([*range(1, 400, 11), 9999]) | {2: initial_vectors[2]}
    schema = "id bigint, vector array<double>"
    stored_df = materialize(
        build_neighbour_lists(
            create_small_df(spark, initial_vectors.items(), schema), 5
        )
    )
    refreshed_df = refresh_neighbour_lists(
        stored_df, create_small_df(spark, changes.items(), schema), 5
    )
    rows = [
        (id_, 0, vector)
        for id_, vector in (initial_vectors | changes).items()
        if vector
    ]
    assert_same_rows(pairs(refreshed_df), brute_force.neighbours(rows, rows, 5))


def test_approximate_search_expands_to_meet_target_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(2500, 4))
    rows = [(i, 0, vector) for i, vector in enumerate(vectors.tolist())]
    approx_pairs = collect_rows(
        pairs(
            build_approx_neighbour_lists(
                create_small_df(spark, rows, POINT_SCHEMA), 5, recall=0.99
            )
        )
    )
    kth_distances = np.sort(brute_force.pairwise_distances(vectors, vectors), axis=1)[
        :, 5
    ]
    assert (
        np.mean(
            [
                distance <= kth_distances[seed] + 1e-9
                for seed, _, _, distance in approx_pairs
            ]
        )
        >= 0.99
    )


@settings(max_examples=25, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    size=st.integers(1, 1200),
    width=st.integers(1, 6),
    offset=st.sampled_from([0.0, 1e9]),
    decimals=st.sampled_from([0, 3]),
)
def test_candidate_pairs_include_true_nearest_neighbours(
    seed, size, width, offset, decimals
):
    rng = np.random.default_rng(seed)
    scales = 10.0 ** rng.integers(-1, 5, width)
    points = (rng.normal(size=(size + 40, width)) * scales).round(decimals) + offset
    seeds, candidates = points[:60], points[40:]
    distance_bounds = np.full(len(seeds), np.inf)
    candidate_pairs = set(
        zip(
            *find_candidate_pairs(
                seeds, candidates, distance_bounds, NeighbourConfig(4)
            )[:2]
        )
    )
    nearest = np.argsort(
        brute_force.pairwise_distances(seeds, candidates), axis=1, kind="stable"
    )[:, :5]
    assert {
        (row, column) for row in range(len(seeds)) for column in nearest[row]
    } <= candidate_pairs


def test_subdivided_cells_use_subtree_splits():
    points = np.random.default_rng(3).normal(size=(800, 2))
    coarse_cells = Cells.fit(points, 200)
    cell_ids = coarse_cells.locate(points)
    subtrees = {cell: Cells.fit(points[cell_ids == cell], 25) for cell in set(cell_ids)}
    sizes = np.unique(
        coarse_cells.subdivided(subtrees).locate(points), return_counts=True
    )[1]
    assert sizes.tolist() == [25] * 32
