"""Pairwise cosine distances within blocks of consecutive rows.

Rows in different blocks are never compared, so the cost is linear in the table size and each task
holds only one block in memory at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.kernels.arrays import make_squared_distance_fn, to_matrix
from soundshelf.operators.ordering import with_row_numbers
from soundshelf.runtime import shuffle_tasks, task_count

BLOCK_SIZE = 10_000
MAX_BLOCK_SIZE = 1_000_000
_PAIRS_PER_STRIP = 500_000
_STRIPS_PER_TASK = 64


def assign_blocks(points: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add a 1-based ``block`` number that increments every ``block_size`` rows in ``id`` order."""
    if not 1 <= block_size <= MAX_BLOCK_SIZE:
        raise ValueError(f"block_size must be from 1 to {MAX_BLOCK_SIZE:,}")
    numbered = with_row_numbers(points, [], ["id"])
    return numbered.select(
        *points.columns, F.expr(f"before div {block_size} + 1").alias("block")
    )


def summarize_distances(blocks: DataFrame) -> DataFrame:
    """Compute each row's ``n_others``, mean and max distance, and ``nearest_id`` within its block.

    The distance matrix is processed in strips of rows and never fully materialized. All vectors
    must be nonzero.
    """

    def summarize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        vectors = _centred_unit_vectors(block)
        size = len(vectors)
        sq_distance_fn = make_squared_distance_fn(vectors)
        strip_stats = []
        rows_per_strip = max(1, _PAIRS_PER_STRIP // size)
        for start in range(0, size, rows_per_strip):
            sq_distances = sq_distance_fn(vectors[start : start + rows_per_strip])
            diagonal = np.arange(len(sq_distances)), start + np.arange(
                len(sq_distances)
            )
            sq_distances[diagonal] = 0
            sums = sq_distances.sum(axis=1)
            maxima = sq_distances.max(axis=1)
            sq_distances[diagonal] = np.inf
            strip_stats.append((sums, maxima, sq_distances.argmin(axis=1)))
        sums, maxima, nearest_idx = map(np.concatenate, zip(*strip_stats))
        is_singleton = np.full(size, size == 1)
        return pa.table(
            {
                "id": block["id"],
                "block": block["block"],
                "n_others": np.full(size, size - 1),
                "mean_distance": pa.array(
                    sums.clip(0) / 2 / max(size - 1, 1), mask=is_singleton
                ),
                "max_distance": pa.array(maxima / 2, mask=is_singleton),
                "nearest_id": block["id"].take(
                    pa.array(nearest_idx, mask=is_singleton)
                ),
            }
        )

    id_type = blocks.schema["id"].dataType.simpleString()
    return (
        blocks.select("id", "block", "vector", F.col("block").cast("int").alias("turn"))
        .repartitionById(shuffle_tasks(blocks.sparkSession), "turn")
        .groupBy("turn")
        .applyInArrow(
            summarize_block,
            f"id {id_type}, block bigint, n_others bigint, mean_distance double, "
            f"max_distance double, nearest_id {id_type}",
        )
    )


def compute_distance_matrices(
    blocks: DataFrame, strip_pairs: int = _PAIRS_PER_STRIP
) -> DataFrame:
    """Return each block's distance matrix as ``block``, ``id_a``, ``id_b`` and ``distance``.

    The diagonal is included, so the row count is the number of songs times the block size. Each
    matrix is split into strips of about ``strip_pairs`` pairs, which are assigned to tasks
    round-robin so that no task has to emit a whole block.
    """
    block_sizes = blocks.groupBy("block").count()
    n_blocks, max_size = block_sizes.agg(F.count("*"), F.max("count")).first()
    n_strips = math.ceil(max_size / max(1, strip_pairs // max_size)) if n_blocks else 1

    def compute_strip(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        vectors = _centred_unit_vectors(block)
        row_indices = np.arange(block["strip"][0].as_py(), len(vectors), n_strips)
        sq_distances = make_squared_distance_fn(vectors)(vectors[row_indices]).clip(0)
        sq_distances[np.arange(len(row_indices)), row_indices] = 0
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], sq_distances.size),
                "id_a": block["id"].take(np.repeat(row_indices, len(vectors))),
                "id_b": block["id"].take(
                    np.tile(np.arange(len(vectors)), len(row_indices))
                ),
                "distance": sq_distances.ravel() / 2,
            }
        )

    n_tasks = task_count(blocks.sparkSession, n_blocks * n_strips, _STRIPS_PER_TASK)
    id_type = blocks.schema["id"].dataType.simpleString()
    return (
        blocks.select("id", "block", "vector")
        .withColumn("strip", F.explode(F.sequence(F.lit(0), F.lit(n_strips - 1))))
        .withColumn("turn", F.expr(f"int((block * {n_strips} + strip) % {n_tasks})"))
        .repartitionById(n_tasks, "turn")
        .groupBy("turn", "block", "strip")
        .applyInArrow(
            compute_strip,
            f"block bigint, id_a {id_type}, id_b {id_type}, distance double",
        )
    )


def _centred_unit_vectors(block: pa.Table) -> np.ndarray:
    """L2-normalize the block's vectors and subtract their mean.

    Cosine distance is half the squared Euclidean distance between unit vectors. Centring keeps
    it numerically accurate even when all vectors point in almost the same direction.
    """
    vectors = to_matrix(block["vector"])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors - unit_vectors.mean(axis=0)
