"""Compare whole-catalog similarity jobs that have no reference SQL with brute-force results."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from soundshelf.operators import cosine, neighbours
from soundshelf.plans.inputs_sql import nearest
from soundshelf.runtime import create_small_df
from tests.compare import assert_same_rows, collect_rows
from tests.tables import update


def test_cosine_distance_matrices_match_known_values(spark):
    vectors = [[1.0, 0], [0, 1], [1, 1], [2, 2], [-1, 0]]
    points_df = create_small_df(
        spark, enumerate(vectors, start=1), "id int, vector array<double>"
    )
    blocks_df = cosine.assign_blocks(points_df, 2)
    off_diagonal = [(1, 1, 2, 1.0), (1, 2, 1, 1.0), (2, 3, 4, 0.0), (2, 4, 3, 0.0)]
    diagonal = [((n + 1) // 2, n, n, 0.0) for n in range(1, 6)]
    assert_same_rows(
        cosine.compute_distance_matrices(blocks_df), off_diagonal + diagonal
    )
    singleton_df = cosine.summarize_distances(blocks_df).filter("id = 5")
    assert collect_rows(singleton_df) == [(5, 3, 0, None, None, None)]
    full_matrix_df = cosine.compute_distance_matrices(
        cosine.assign_blocks(points_df, 5)
    )
    first_row = sorted(
        collect_rows(full_matrix_df.filter("id_a = 1").select("id_b", "distance"))
    )
    assert [distance for _, distance in first_row] == approx(
        [0, 1, 0.292893, 0.292893, 2], abs=1e-6
    )


def test_single_block_is_computed_across_multiple_partitions(spark):
    vectors = np.random.default_rng(0).normal(size=(60, 3))
    points_df = create_small_df(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    )
    pairs_df = cosine.compute_distance_matrices(
        cosine.assign_blocks(points_df), strip_pairs=300
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert_same_rows(
        pairs_df,
        [
            (1, *ids, dist)
            for ids, dist in np.ndenumerate(1 - unit_vectors @ unit_vectors.T)
        ],
    )
    assert pairs_df.select(F.spark_partition_id()).distinct().count() > 1
