"""Compute a target's rank among all of a seed's neighbours, with no top-K cutoff.

Ranking is a range count: the number of points within the seed-to-target radius. The vector space is
partitioned into a tree of cells, where each node stores its row count and bounding box. Each seed
sums the counts of boxes fully inside its radius, prunes those outside, and is routed only to the
cells that partially overlap it.

Identical vectors cannot be split across cells. A duplicate set larger than a cell (identified by
the ``heap`` column) is collapsed into one weighted point, and ties with it are resolved with a
running total over its ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soundshelf.kernels.arrays import group_indices_by_value, to_matrix
from soundshelf.kernels.boxes import Boxes
from soundshelf.kernels.search import count_nearer, row_distances
from soundshelf.operators.grid import on_grid
from soundshelf.operators.joins import join_figures
from soundshelf.operators.ordering import with_running_totals
from soundshelf.operators.space import (
    CELL,
    GROUP,
    BoundedCells,
    partition_into_bounded_cells,
)
from soundshelf.runtime import materialize

CELL_ROWS = 8192
BLOCK_ROWS = 32_768
_PAIR = ["seed_id", "target_id"]


def compute_neighbour_ranks(
    pairs: DataFrame,
    points: DataFrame,
    within: str,
    block_rows: int = BLOCK_ROWS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return ``seed_id``, ``target_id`` and the target's 1-based ``rank`` for each pair.

    The other points in the seed's group are ranked by distance to the seed, with ties broken by
    ascending id. They are only counted, never sorted or listed.

    Args:
        pairs: Distinct pairs of different points in the same group: ``seed_id``, ``seed_vector``,
            ``target_id``, ``target_vector`` and the integer column ``within``.
        points: A unique ``id``, ``vector`` and ``within``.
        block_rows: Maximum number of queries, and of points, per cell that a task holds at once.
        cell_rows: Approximate maximum number of points per cell. Neither size affects the result.
    """
    group = F.col(within).cast("long").alias(GROUP)
    grouped = points.select("id", "vector", group).dropna(subset=[GROUP])
    cells = partition_into_bounded_cells(grouped, cell_rows)
    queries = pairs.select(*_PAIR, group, "seed_vector", "target_vector")
    routes = materialize(_route_pairs_to_cells(queries, cells.boxes))
    weighted_points, duplicate_ids = _collapse_duplicate_vectors(cells)

    def key_by_cell(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed(GROUP, "group").withColumn(
            GROUP, F.col(CELL).cast("long")
        )

    cell_queries = routes.dropna(subset=[CELL]).withColumn("id", F.xxhash64(*_PAIR))
    schema = routes.select(
        *_PAIR, "ahead", F.col("target_id").alias("heap")
    ).schema.toNullable()
    counts = on_grid(
        key_by_cell(cell_queries),
        key_by_cell(weighted_points),
        block_rows,
        _count_in_cell,
        schema,
    )
    if duplicate_ids is not None:
        counts = materialize(counts)
        counts = counts.unionByName(
            _count_ahead_in_ties(counts.dropna(subset=["heap"]), duplicate_ids)
        )
    partial_counts = counts.drop("heap").union(
        routes.filter(F.col(CELL).isNull()).select(*_PAIR, "ahead")
    )
    return partial_counts.groupBy(*_PAIR).agg((F.sum("ahead") + 1).alias("rank"))


def _route_pairs_to_cells(pairs: DataFrame, boxes: Boxes) -> DataFrame:
    """Emit a row for each ``_cell`` that partially overlaps a pair's radius.

    Each pair also gets one row with a null cell, whose ``ahead`` count covers the boxes fully
    inside the radius.
    """
    broadcast_boxes = pairs.sparkSession.sparkContext.broadcast(tuple(boxes))
    query_schema = pairs.drop("target_vector").schema
    schema = StructType(
        [*query_schema, *StructType.fromDDL(f"radius double, {CELL} int, ahead long")]
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Boxes(*broadcast_boxes.value)
        for batch in batches:
            seeds = to_matrix(batch["seed_vector"], tree.width)
            radius = row_distances(seeds, to_matrix(batch["target_vector"], tree.width))
            queries = batch.select(query_schema.names).append_column(
                "radius", pa.array(radius)
            )
            # The seed is counted like any other point but is not its own neighbour, so subtract it.
            wins_tie = pc.less(batch["seed_id"], batch["target_id"]).to_numpy(
                zero_copy_only=False
            )
            n_ahead = -((radius > 0) | wins_tie).astype(np.int64)
            for rows, nodes, is_contained in tree.reached(
                batch[GROUP].to_numpy(), seeds, radius
            ):
                np.add.at(n_ahead, rows[is_contained], tree.rows[nodes[is_contained]])
                routed_columns = queries.take(rows[~is_contained]).columns
                null_counts = pa.nulls(len(routed_columns[0]), pa.int64())
                yield pa.record_batch(
                    [*routed_columns, nodes[~is_contained], null_counts], schema.names
                )
            null_cells = pa.nulls(len(queries), pa.int32())
            yield pa.record_batch([*queries.columns, null_cells, n_ahead], schema.names)

    return pairs.mapInArrow(route_batches, schema)


def _collapse_duplicate_vectors(
    cells: BoundedCells,
) -> tuple[DataFrame, DataFrame | None]:
    """Collapse each oversized set of duplicate vectors into one row, weighted by ``copies``.

    Returns:
        The weighted points, and the member ids of each duplicate set (``heap``), or ``None`` if no
        cell is oversized.
    """
    points, boxes, cell_rows = cells
    weighted_points = points.withColumn("copies", F.lit(1).cast("long"))
    oversized_ids = np.flatnonzero((boxes.child == 0) & (boxes.rows > 2 * cell_rows))
    if len(oversized_ids) == 0:
        return weighted_points, None
    oversized_cells = F.broadcast(
        points.sparkSession.createDataFrame(pa.table({CELL: oversized_ids}))
    )
    keys = [CELL, GROUP, "vector"]
    grouped = points.join(oversized_cells, CELL, "left_semi").groupBy(*keys)
    duplicate_sets = grouped.agg(
        F.min("id").alias("heap"), F.count("*").alias("copies")
    )
    duplicate_sets = materialize(duplicate_sets.filter(F.col("copies") > cell_rows))
    tagged = join_figures(
        weighted_points, duplicate_sets.drop("copies"), keys, spread_by="id", how="left"
    )
    uncollapsed = tagged.filter("heap IS NULL").drop("heap")
    duplicate_ids = tagged.dropna(subset=["heap"]).select("heap", "id")
    return (
        uncollapsed.unionByName(duplicate_sets.withColumnRenamed("heap", "id")),
        duplicate_ids,
    )


def _count_in_cell(visitors: pa.Table, blocks: Iterator[pa.Table]) -> pa.Table:
    """Count the cell's points ranked ``ahead`` of the target for each query in ``visitors``.

    Also emits a row for each duplicate set (``heap``) that ties with a target.
    """
    seeds = to_matrix(visitors["seed_vector"])
    radius = visitors["radius"].to_numpy()
    queries_by_group = group_indices_by_value(visitors["group"].to_numpy())
    n_ahead = np.zeros(len(visitors), np.int64)
    ties = []

    def build_result(
        rows: np.ndarray, counts: np.ndarray, set_id: pa.Scalar
    ) -> pa.Table:
        columns = [
            *visitors.select(_PAIR).take(rows).columns,
            counts,
            pa.repeat(set_id, len(rows)),
        ]
        return pa.table(columns, [*_PAIR, "ahead", "heap"])

    for block in blocks:
        ids = pa.chunked_array(visitors["target_id"].chunks + block["id"].chunks)
        target_keys, point_keys = np.split(
            pc.rank(ids, tiebreaker="dense").to_numpy(), [len(visitors)]
        )
        vectors = to_matrix(block["vector"], seeds.shape[1])
        copies = block["copies"].to_numpy()
        for group, rows in group_indices_by_value(block["group"].to_numpy()).items():
            if group not in queries_by_group:
                continue
            query_idx = queries_by_group[group]
            single_idx = rows[copies[rows] == 1]
            n_ahead[query_idx] += count_nearer(
                seeds[query_idx],
                vectors[single_idx],
                radius[query_idx],
                target_keys[query_idx],
                point_keys[single_idx],
            )
            for duplicate_idx in rows[copies[rows] > 1]:
                deltas = (
                    row_distances(seeds[query_idx], vectors[duplicate_idx])
                    - radius[query_idx]
                )
                n_ahead[query_idx[deltas < 0]] += copies[duplicate_idx]
                tied_idx = query_idx[deltas == 0]
                ties.append(
                    build_result(
                        tied_idx, np.zeros_like(tied_idx), block["id"][duplicate_idx]
                    )
                )
    totals = build_result(np.arange(len(n_ahead)), n_ahead, pa.scalar(None, ids.type))
    return pa.concat_tables([totals, *ties])


def _count_ahead_in_ties(ties: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """For each pair tied with a duplicate set, count the set's ids smaller than the target's."""
    queries = ties.select("heap", *_PAIR, F.lit(0).alias("weight"))
    combined = queries.union(duplicate_ids.select("heap", "id", "id", F.lit(1)))
    totals = with_running_totals(
        combined, ["heap"], ["target_id", "weight", "seed_id"], F.col("weight")
    )
    return totals.filter("weight = 0").select(
        *_PAIR, F.col("before").alias("ahead"), "heap"
    )
