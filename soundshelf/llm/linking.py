"""Find the connected components of all links within groups, without enumerating every pair.

A task compares the members of a group against successive pivots. It skips members that are already
connected and stops once all are. A group of duplicates therefore costs one comparison per member,
and the task emits only a spanning forest.

A group too large for one task is hash-partitioned into *cells* twice, with different seeds, which
is enough to connect a large set of duplicates. If the group still spans several components, the
members outside the largest one are compared with all others in tiles of bounded size. No link is
lost at any group size, and only a large group of mutually dissimilar members costs quadratic work.

A membership may be *deferred*. It is then excluded from the initial cells, and its payload is
shuffled only if the group remains disconnected. Duplicates, which share many groups, are therefore
shuffled only once.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.llm.texts import run_starts, slices_by_weight
from soundshelf.operators.components import EDGES_PER_TASK, connected_components
from soundshelf.operators.joins import join_figures
from soundshelf.runtime import (
    materialize,
    materialize_with_count,
    shuffle_tasks,
    task_count,
)

CELL_ROWS = 1024
_CELLS_PER_TASK = 64
_CELLS_PER_BATCH = 2

# Given a task's rows, the factory returns a predicate that takes two arrays of row indices and
# tests whether each pair is linked. Within one call, all pairs of a cell share the same first row.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.Table], PairPredicate]


def find_linked_components(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: PairPredicateFactory,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each linked ``doc_id`` with its ``component``, the smallest id reachable from it.

    Args:
        members: Rows of ``group``, ``doc_id`` and ``weight``, the number of rows (at least 1) that
            the member counts as when sizing cells. A boolean ``deferred`` column is optional.
        payloads: Each ``doc_id`` with the columns that ``make_predicate`` needs.
    """
    spark = members.sparkSession

    def find_edges(cells: DataFrame) -> DataFrame:
        cells, weight = materialize_with_count(cells, F.col("weight"))
        n_tasks = max(
            shuffle_tasks(spark), task_count(spark, weight, _CELLS_PER_TASK * cell_rows)
        )
        rows = join_figures(payloads, cells, "doc_id", spread_by="doc_id")
        sorted_rows = rows.repartition(n_tasks, "cell").sortWithinPartitions(
            "cell", F.desc("leads")
        )
        return sorted_rows.mapInArrow(
            lambda b: _iter_spanning_forests(b, make_predicate, cell_rows),
            "src long, dst long",
        )

    if "deferred" not in members.columns:
        members = members.withColumn("deferred", F.lit(False))
    members = materialize(members)
    n_cells = F.ceil(F.expr("sum(if(deferred, 0, weight))") / cell_rows).alias(
        "n_cells"
    )
    groups = members.groupBy("group").agg(
        n_cells, F.bool_or("deferred").alias("partial")
    )
    unresolved_groups, n_unresolved = materialize_with_count(
        groups.filter("n_cells > 1 OR partial").drop("partial")
    )
    with_cell_counts = join_figures(
        members, unresolved_groups, "group", spread_by="doc_id", how="left"
    )
    components = _compute_components(
        find_edges(_assign_initial_cells(with_cell_counts.filter("NOT deferred")))
    )
    if n_unresolved == 0:
        return components

    unresolved_members = with_cell_counts.filter("n_cells IS NOT NULL")
    tiles, n_rows = materialize_with_count(
        _assign_tile_cells(unresolved_members, components, cell_rows)
    )
    return (
        _compute_components(find_edges(tiles).union(components))
        if n_rows
        else components
    )


def spanning_forest(
    cells: np.ndarray,
    is_leader: np.ndarray,
    is_follower: np.ndarray,
    are_linked: PairPredicate,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that form a spanning forest of the links within each cell.

    A pair is a candidate if one row is a leader and a later one is a follower. Rows must be sorted
    by cell, leaders first. All cells advance to their next pivot in lockstep.
    """
    rows = labels = np.arange(len(cells))
    forest = [np.empty((2, 0), np.int64)]
    while len(rows):
        is_first = run_starts(cells[rows])
        cell_starts = np.flatnonzero(is_first)
        cell_idx = np.cumsum(is_first) - 1
        pivots = cell_starts[cell_idx]
        is_disconnected = (labels != labels[pivots]) & is_leader[rows[pivots]]
        candidates = np.flatnonzero(is_disconnected & is_follower[rows])
        matches = (
            candidates[are_linked(rows[pivots[candidates]], rows[candidates])]
            if len(candidates)
            else candidates
        )
        if len(matches):
            matches = matches[np.unique(labels[matches], return_index=True)[1]]
            forest.append(np.array([rows[pivots[matches]], rows[matches]]))
            label_map = np.arange(len(cells))
            label_map[labels[matches]] = labels[pivots[matches]]
            labels = label_map[labels]
            is_disconnected &= labels != labels[pivots]
        is_active = (
            np.logical_or.reduceat(is_disconnected, cell_starts)[cell_idx] & ~is_first
        )
        rows, labels = rows[is_active], labels[is_active]
    return tuple(np.hstack(forest))


def _iter_spanning_forests(
    batches: Iterable[pa.RecordBatch],
    make_predicate: PairPredicateFactory,
    cell_rows: int,
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_cell(batches, _CELLS_PER_BATCH * cell_rows):
        cells, is_leader, is_follower = (
            rows[name].to_numpy() for name in ("cell", "leads", "follows")
        )
        src, dst = spanning_forest(cells, is_leader, is_follower, make_predicate(rows))
        ids = rows["doc_id"].to_numpy()
        yield pa.record_batch({"src": ids[src], "dst": ids[dst]})


def _rebatch_by_cell(
    batches: Iterable[pa.RecordBatch], target_weight: int
) -> Iterator[pa.Table]:
    """Rebatch cell-sorted rows into tables of about ``target_weight`` without splitting a cell."""
    buffered = []
    for batch in batches:
        for chunk in slices_by_weight(batch["weight"].to_numpy(), target_weight):
            rows = pa.Table.from_batches([*buffered, batch[chunk]])
            last_cell_start = np.flatnonzero(run_starts(rows["cell"].to_numpy()))[-1]
            if last_cell_start:
                yield rows.slice(0, last_cell_start)
            buffered = rows.slice(last_cell_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _dealt(seed: Column, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(seed, "group", "doc_id"), n_buckets)


def _select_cell_rows(
    rows: DataFrame, key_cols: list[Column], is_leader: Column, is_follower: Column
) -> DataFrame:
    cell = F.xxhash64("group", *key_cols).alias("cell")
    return rows.select(
        cell, "doc_id", "weight", is_leader.alias("leads"), is_follower.alias("follows")
    )


def _assign_initial_cells(members: DataFrame) -> DataFrame:
    """Assign a small group to one cell, and hash-partition a large one with two different seeds."""
    n_cells = F.coalesce("n_cells", F.lit(1))
    seeded = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least(n_cells, F.lit(2))))
    )
    key_cols = [F.col("deal"), _dealt(F.col("deal"), n_cells)]
    return _select_cell_rows(seeded, key_cols, F.lit(True), F.lit(True))


def _assign_tile_cells(
    members: DataFrame, components: DataFrame, cell_rows: int
) -> DataFrame:
    """Build cells that pair each member outside its group's largest component with the whole group.

    Those members are hashed into blocks numbered from 0, and the largest component into the blocks
    after them. A tile is a pair of blocks, where the lower block holds the leaders and is never
    part of the largest component. A small group is a single tile, with those members as leaders.
    """
    labelled = members.join(components, "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_weights = labelled.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight") / cell_rows).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / cell_rows).alias("outer"),
        (F.sum("weight") <= cell_rows).alias("is_light"),
    )
    with_layout = join_figures(
        labelled, layouts.filter("outer > 0"), "group", spread_by="doc_id"
    )

    n_inner = F.col("inner")
    n_outer = F.col("outer")
    block = F.col("block")
    is_outside = F.col("component") != F.col("largest")
    hashed_block = F.when(is_outside, _dealt(F.lit(0), n_outer)).otherwise(
        n_outer + _dealt(F.lit(0), n_inner)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    fits_one_cell = F.col("is_light")
    paired = with_layout.withColumn(
        "block", F.when(fits_one_cell, 0).otherwise(hashed_block)
    ).withColumn(
        "partner", F.explode(F.when(fits_one_cell, F.array(block)).otherwise(partners))
    )
    lower = F.least(block, "partner")
    upper = F.greatest(block, "partner")
    return _select_cell_rows(
        paired, [lower, upper], is_outside & (block == lower), block == upper
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    edges, n_edges = materialize_with_count(edges)
    n_tasks = max(1, math.ceil(n_edges / EDGES_PER_TASK))
    roots = materialize(connected_components(edges.coalesce(n_tasks)))
    min_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    labelled = join_figures(roots, min_ids, "root", spread_by="node")
    return materialize(labelled.select(F.col("node").alias("doc_id"), "component"))
