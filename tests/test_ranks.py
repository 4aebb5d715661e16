"""Cell-based ranking matches a full sort and scans only cells on the search radius boundary."""

import numpy as np
import pytest
from hypothesis import settings
from soundshelf.operators import ranks, space
from soundshelf.operators.ranks import compute_neighbour_ranks
from soundshelf.runtime import create_small_df
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.test_neighbours import POINT_SCHEMA, make_skewed_points

PAIR_SCHEMA = (
    "seed_id long, shelf int, seed_vector array<double>, "
    "target_id long, target_vector array<double>"
)


def assert_ranks(
    spark, rows: list[tuple], expected: list[tuple], **size_options
) -> None:
    points_by_id = {id_: (cluster_id, vector) for id_, cluster_id, vector in rows}
    pair_rows = [
        (seed, *points_by_id[seed], target, points_by_id[target][1])
        for seed, _, target, _ in expected
    ]
    pairs_df = create_small_df(spark, pair_rows, PAIR_SCHEMA)
    points_df = create_small_df(spark, rows, POINT_SCHEMA)
    ranks_df = compute_neighbour_ranks(pairs_df, points_df, "shelf", **size_options)
    assert_same_rows(
        ranks_df, [(seed, target, rank) for seed, rank, target, _ in expected]
    )


@pytest.fixture
def met(monkeypatch) -> dict:
    """Capture the cell lookups (``visits``) and candidates (``stock``) passed to ``on_grid``."""
    captured, original_on_grid = {}, ranks.on_grid

    def on_grid_spy(visits, candidates, *args):
        captured.update(visits=visits, stock=candidates)
        return original_on_grid(visits, candidates, *args)

    monkeypatch.setattr(ranks, "on_grid", on_grid_spy)
    return captured


@pytest.mark.parametrize("n_points", [4000, 16_000])
def test_seed_scans_few_cells_regardless_of_radius(spark, met, n_points):
    vectors = np.random.default_rng(0).normal(size=(n_points, 4)) * [60_000, 30, 1, 1]
    rows = [(n, 1, vector) for n, vector in enumerate(vectors.tolist())]
    expected = brute_force.neighbours(rows[:10], rows, n_points)[:: n_points // 7]
    assert_ranks(spark, rows, expected, cell_rows=200)
    assert met["stock"].select("_cell").distinct().count() >= n_points // 250
    cells_per_pair = collect_rows(
        met["visits"].groupBy("seed_id", "target_id").count().select("count")
    )
    assert (
        max(cells_per_pair) <= (4,)
        and max(rank for _, rank, *_ in expected) > 0.8 * n_points
    )


def test_skewed_duplicate_vectors_are_collapsed_into_one_row(spark, met):
    rows = make_skewed_points(2400)
    assert_ranks(
        spark,
        rows,
        brute_force.neighbours(rows[::150], rows, 2400)[::13],
        cell_rows=100,
    )
    assert (
        met["stock"].count() <= 1600
        and met["stock"].filter("copies >= 800").count() == 1
    )


def test_ties_are_broken_by_id_with_only_two_distinct_vectors(spark, met):
    rows = [(n, 1, [float(n % 3 == 0), 0.0]) for n in range(900)]
    assert_ranks(
        spark, rows, brute_force.neighbours(rows[::100], rows, 900)[::29], cell_rows=100
    )
    assert met["stock"].count() == 2


def test_cells_grow_and_are_read_in_blocks_when_bounding_boxes_exceed_limit(
    spark, met, monkeypatch
):
    monkeypatch.setattr(space, "MAX_BOX_BYTES", 1000)
    rows = make_skewed_points(1500)[500:]
    expected = brute_force.neighbours(rows[::100] + rows[-6:-3], rows, 1000)[::5]
    assert_ranks(spark, rows, expected, cell_rows=10, block_rows=120)
    assert met["stock"].select("_cell").distinct().count() < 12


def test_handles_empty_inputs(spark):
    assert_ranks(spark, [], [])
