"""Distributed k-nearest-neighbour join between seeds (query points) and candidates.

The strategy depends on the input sizes. If one side is small it is broadcast, and the other is
scanned without a shuffle. Otherwise the space is partitioned into cells with similar row counts and
searched in two shuffles:

1. Each seed is searched against its own cell, giving an upper bound on its k-th neighbour distance.
2. Each seed probes only the other cells within that bound, and is compared only with candidates
   close enough to the cell boundary. Its partial neighbour lists are then merged.

Points and lists are shuffled as compressed blocks rather than one row per probe or neighbour. Probe
results are routed back to the batch in which the seed was first searched.

A large group simply spans many cells. A cell with too many seeds is split into shards. A cell with
too many candidates contains duplicates of one vector, of which only those with the smallest ids can
appear in a result.

For high-dimensional vectors without structure, every cell is close to every seed and pruning is
ineffective. This is detected on a sample of the seeds. The search then falls back to a block nested
loop join on a grid, where each task keeps a running top-k per seed.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from soundshelf.kernels.arrays import (
    coalesce_batches,
    group_indices_by_value,
    sort_and_deduplicate,
    to_list_array,
    to_matrix,
)
from soundshelf.kernels.blocks import from_block, serialize_block
from soundshelf.kernels.search import NeighbourConfig, Tiling, find_candidate_pairs
from soundshelf.operators.grid import on_grid
from soundshelf.operators.ordering import top_n_per_group
from soundshelf.operators.sampling import sample_rows
from soundshelf.operators.space import (
    BLOCKS,
    CELL,
    DIVISOR,
    GROUP,
    CellShards,
    SpacePartition,
    build_block_row,
    apply_divisor,
    collect_cell_stats,
    unpack_blocks,
    partition_space,
)
from soundshelf.runtime import core_count, coalesce_by_size, materialize
from soundshelf.schema import require_columns

RADIUS, PLACE = "_radius", "_place"
# Approximate total number of neighbour entries per batch of seeds.
BATCH_ENTRIES = 2**17
_SMALLEST_CELL = 1024
_PIECES_PER_CORE = 4
_SCAN_BYTES_PER_TASK = 2**30
# Cell pruning is assumed to be effective up to _NARROW dimensions. Above that it is tested on a
# sample of seeds, and abandoned if they would probe more than the maximum number or fraction of cells.
_NARROW = 16
_TRIAL_SEEDS = 128
_MOST_VISITS = 128
_MOST_VISITED_SHARE = 0.25


class SearchLimits(NamedTuple):
    """Size thresholds that control the execution plan. They never affect exact search results.

    Attributes:
        broadcast_seeds: Maximum number of seeds to broadcast.
        broadcast_candidates: Maximum number of candidates to broadcast.
        broadcast_bytes: Maximum size in bytes of a broadcast side.
        task_rows: Target number of rows from each side that a task holds at a time.
        task_bytes: Byte budget that lowers ``task_rows`` for wide rows.
    """

    broadcast_seeds: int = 30_000
    broadcast_candidates: int = 10_000
    broadcast_bytes: int = 32 * 2**20
    task_rows: int = 65_536
    task_bytes: int = 32 * 2**20


class _Extent(NamedTuple):
    rows: int
    width: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "_Extent":
        row_bytes = 8 * (F.size("vector") + len(df.columns))
        for name, data_type in df.drop("vector").dtypes:
            if data_type.startswith(("string", "binary", "array", "map", "struct")):
                row_bytes += F.coalesce(
                    F.octet_length(F.col(name).cast("string")), F.lit(0)
                )
        n_rows, n_dims, total_bytes = df.agg(
            F.count("*"), F.max(F.size("vector")), F.sum(row_bytes)
        ).first()
        return cls(n_rows, n_dims or 0, total_bytes or 0)


def _is_within_limits(df: DataFrame, most_rows: int, max_bytes: int) -> bool:
    """Check ``df`` against the row and byte limits, avoiding a full scan if it has too many rows."""
    return (
        len(df.select().take(most_rows + 1)) <= most_rows
        and _Extent.of(df).size <= max_bytes
    )


def nearest_neighbours(
    seeds: DataFrame,
    candidates: DataFrame,
    nearness: NeighbourConfig = NeighbourConfig(),
    within: str | None = None,
    keep_vector: bool = False,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Find each seed's nearest candidates, excluding self-matches and breaking ties by smallest id.

    Both inputs need an ``id`` and a finite ``vector``. Seeds must be unique by id, but candidates
    may contain exact duplicates, which avoids shuffling a catalog just to deduplicate it. Both are
    read more than once, so materialize expensive inputs. For a self-join, pass one DataFrame twice.

    To scale each vector by a per-row value, such as its norm, supply that positive value in the
    ``DIVISOR`` column. Coordinate values repeat only before division, so they compress much better.

    Args:
        within: An integer join key in both inputs. Seeds only match candidates with the same key,
            and rows with a null key are dropped. Vectors in a group must have the same dimension.
        keep_vector: Also return the seed's ``vector``.

    Returns:
        One row per seed with its columns except ``vector``, and ``neighbours``: a possibly empty
        array, nearest first, of structs with ``sort_key``, ``id``, ``distance`` and the
        candidate's other columns.
    """
    if nearness.top_n < 1:
        raise ValueError("top_n must be at least 1")
    is_self_join = seeds is candidates
    unscaled = with_group(candidates, within)
    candidates = apply_divisor(unscaled)
    seeds = candidates if is_self_join else apply_divisor(with_group(seeds, within))
    seed_output = seeds.drop(GROUP) if keep_vector else seeds.drop(GROUP, "vector")
    candidate_output = candidates.drop(GROUP, "vector", *filter(None, [within]))
    search = _SearchStrategy(nearness, seed_output.schema, candidate_output.schema)

    if _is_within_limits(
        candidates, limits.broadcast_candidates, limits.broadcast_bytes
    ):
        return _search_broadcast_candidates(seeds, candidates, search, limits)
    if not is_self_join and _is_within_limits(
        seeds, limits.broadcast_seeds, limits.broadcast_bytes
    ):
        return _search_broadcast_seeds(seeds, candidates, search, limits)

    stats = _Extent.of(candidates)
    task_rows = min(limits.task_rows, 1 + limits.task_bytes * stats.rows // stats.size)
    rows_per_split = stats.rows // (_PIECES_PER_CORE * core_count(seeds.sparkSession))
    cell_rows = min(task_rows, max(_SMALLEST_CELL, rows_per_split))
    space = partition_space(
        unscaled, stats.rows, stats.width, cell_rows, along_gaps=True
    )
    if stats.width > _NARROW and not _cuts_prune(
        seeds, candidates, space, stats, nearness, limits
    ):
        return _search_on_grid(seeds, candidates, search, cell_rows)
    return _CellJoin(unscaled, search, space, task_rows).run(
        None if is_self_join else seeds
    )


def explode_neighbours(
    neighbour_lists: DataFrame, *seed_columns: Column | str
) -> DataFrame:
    """Return one row per pair: ``seed_id``, ``seed_columns``, ``rank`` and the neighbour's fields."""
    pairs = neighbour_lists.select(
        F.col("id").alias("seed_id"),
        *seed_columns,
        F.posexplode("neighbours").alias("pos", "col"),
    )
    ranked = pairs.select("*", (F.col("pos") + 1).alias("rank"), "col.*")
    return ranked.drop("pos", "col", "sort_key")


def with_group(df: DataFrame, within: str | None) -> DataFrame:
    """Validate the input and add the ``_group`` join key, dropping rows where ``within`` is null."""
    require_columns(
        df, ["id", "vector"] if within is None else ["id", "vector", within]
    )
    df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    if within is None:
        return df.withColumn(GROUP, F.lit(0).cast("bigint"))
    if not isinstance(df.schema[within].dataType, IntegralType):
        raise ValueError(f"{within} must be an integer column")
    return df.where(F.col(within).isNotNull()).withColumn(
        GROUP, F.col(within).cast("bigint")
    )


class _CandidateIndex:
    """In-memory index of a task's candidates, sorted by id and reusable across seed batches."""

    def __init__(self, candidates: pa.Table, nearness: NeighbourConfig):
        self.rows = sort_and_deduplicate(candidates, "id")
        self.nearness = nearness
        self._offers = group_indices_by_value(self.rows[GROUP].to_numpy())
        self._tiled: dict[int, tuple[np.ndarray, Tiling]] = {}

    def pairs(self, seeds: pa.Table) -> list[np.ndarray]:
        """Run :func:`find_candidate_pairs` for each group and concatenate the results."""
        has_radius = RADIUS in seeds.column_names
        radius = (
            seeds[RADIUS].to_numpy() if has_radius else np.full(seeds.num_rows, np.inf)
        )
        seed_vectors = seeds["vector"].combine_chunks()
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for group, group_idx in group_indices_by_value(seeds[GROUP].to_numpy()).items():
            if group in self._offers:
                seed_matrix, (candidate_matrix, tiling) = to_matrix(
                    seed_vectors.take(group_idx)
                ), self._of_group(group)
                seed_idx, candidate_idx, distance = find_candidate_pairs(
                    seed_matrix,
                    candidate_matrix,
                    radius[group_idx],
                    self.nearness,
                    tiling,
                )
                matches.append(
                    (group_idx[seed_idx], self._offers[group][candidate_idx], distance)
                )
        return [np.concatenate(arrays) for arrays in zip(*matches)]

    def _of_group(self, group: int) -> tuple[np.ndarray, Tiling]:
        if group not in self._tiled:
            vectors = to_matrix(self.rows["vector"].take(self._offers[group]))
            self._tiled[group] = vectors, Tiling.of(vectors, self.nearness.top_n)
        return self._tiled[group]


class _SearchStrategy:
    """Runs the per-task search of seeds against candidates and merges partial results."""

    def __init__(
        self, nearness: NeighbourConfig, seeds: StructType, candidates: StructType
    ):
        self.nearness = nearness
        self.batch_rows = max(1, BATCH_ENTRIES // (nearness.top_n + 1))
        self.kept = seeds.names
        self.shown = [name for name in candidates.names if name != "id"]
        neighbour_type = StructType(
            [
                StructField("sort_key", DoubleType()),
                candidates["id"],
                StructField("distance", DoubleType()),
                *(candidates[name] for name in self.shown),
            ]
        )
        neighbours_field = StructField("neighbours", ArrayType(neighbour_type))
        self.schema = StructType([*seeds, neighbours_field]).toNullable()
        self.entry_type = to_arrow_type(neighbour_type.toNullable())

    def run(
        self, seeds: pa.Table, stock: _CandidateIndex
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each seed's neighbour list and the radius within which any better match must lie."""
        top_n = self.nearness.top_n
        candidates = stock.rows
        seed_idx, candidate_idx, distance = stock.pairs(seeds)
        sort_key = self.nearness.sort_key(distance)
        order = np.lexsort((candidate_idx, sort_key, seed_idx))
        if self.nearness.exclude_self:
            not_self = pc.not_equal(
                seeds["id"].take(seed_idx), candidates["id"].take(candidate_idx)
            )
            order = order[not_self.to_numpy()[order]]
        rank = np.arange(len(order)) - np.searchsorted(seed_idx[order], seed_idx[order])
        top_idx = order[rank < top_n]
        nth_idx = order[rank == top_n - 1]

        nearest = candidates.select(["id", *self.shown]).take(candidate_idx[top_idx])
        nearest = nearest.add_column(1, "distance", pa.array(distance[top_idx]))
        nearest = nearest.add_column(0, "sort_key", pa.array(sort_key[top_idx]))
        columns = [column.combine_chunks() for column in nearest.columns]
        structs = pa.StructArray.from_arrays(columns, nearest.column_names)
        neighbours = to_list_array(seed_idx[top_idx], structs, seeds.num_rows)
        radius = np.full(seeds.num_rows, np.inf)
        radius[seed_idx[nth_idx]] = self.nearness.radius(distance[nth_idx])
        return neighbours, radius

    def run_on_blocks(self, seeds: pa.Table, blocks: Iterable[pa.Table]) -> pa.Table:
        """Search a stream of candidate blocks, keeping a running top-k for each seed."""
        radius = np.full(seeds.num_rows, np.inf)
        neighbours = to_list_array(
            np.empty(0, np.int64), pa.array([], self.entry_type), seeds.num_rows
        )
        for block in blocks:
            bounded_seeds = seeds.append_column(RADIUS, pa.array(radius))
            matches = self.run(bounded_seeds, _CandidateIndex(block, self.nearness))[0]
            neighbours = self.improved(
                neighbours, matches.value_parent_indices().to_numpy(), matches.flatten()
            )
            full_idx = np.flatnonzero(
                neighbours.value_lengths().to_numpy() == self.nearness.top_n
            )
            nth_idx = neighbours.offsets.to_numpy()[full_idx + 1] - 1
            radius[full_idx] = self.nearness.radius(
                neighbours.values.field("distance").to_numpy()[nth_idx]
            )
        return self.answers(seeds, neighbours)

    def improved(
        self, neighbours: pa.ListArray, seed_idx: np.ndarray, entries: pa.Array
    ) -> pa.ListArray:
        """Merge ``entries`` into the lists indexed by ``seed_idx``, keeping the top-k of each list."""
        seed_idx = np.concatenate(
            [neighbours.value_parent_indices().to_numpy(), seed_idx]
        )
        combined = pa.concat_arrays(
            [part.cast(self.entry_type) for part in (neighbours.flatten(), entries)]
        )
        keys = {
            "owner": seed_idx,
            "sort_key": combined.field("sort_key"),
            "id": combined.field("id"),
        }
        order = pc.sort_indices(
            pa.table(keys), [(key, "ascending") for key in keys]
        ).to_numpy()
        rank = np.arange(len(order)) - np.searchsorted(seed_idx[order], seed_idx[order])
        top_idx = order[rank < self.nearness.top_n]
        return to_list_array(seed_idx[top_idx], combined.take(top_idx), len(neighbours))

    def answers(self, seeds: pa.Table, neighbours: pa.ListArray) -> pa.Table:
        """Combine the seeds and their neighbour lists into a table matching ``schema``."""
        return seeds.select(self.kept).append_column("neighbours", neighbours)

    def merge(self, partial_lists: DataFrame) -> DataFrame:
        """Merge each seed's partial lists. Spark applies the rank limit before and after the shuffle."""
        entries = partial_lists.select(
            *self.kept, F.explode_outer("neighbours").alias("entry")
        )
        order = [F.col("entry.sort_key").asc_nulls_last(), F.col("entry.id")]
        rank = F.dense_rank().over(Window.partitionBy("id").orderBy(*order))
        top_entries = entries.withColumn("_place", rank).where(
            F.col("_place") <= self.nearness.top_n
        )
        merged = F.sort_array(F.array_distinct(F.collect_list("entry")))
        return top_entries.groupBy(*self.kept).agg(merged.alias("neighbours"))


def _search_broadcast_candidates(
    seeds: DataFrame,
    candidates: DataFrame,
    search: _SearchStrategy,
    limits: SearchLimits,
) -> DataFrame:
    broadcast_candidates = seeds.sparkSession.sparkContext.broadcast(
        candidates.toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _CandidateIndex(broadcast_candidates.value, search.nearness)
        for chunk in coalesce_batches(batches, limits.task_rows, limits.task_bytes):
            for start in range(0, chunk.num_rows, search.batch_rows):
                seed_batch = chunk.slice(start, search.batch_rows)
                yield from search.answers(
                    seed_batch, search.run(seed_batch, index)[0]
                ).to_batches()

    return seeds.mapInArrow(search_partition, search.schema)


def _search_broadcast_seeds(
    seeds: DataFrame,
    candidates: DataFrame,
    search: _SearchStrategy,
    limits: SearchLimits,
) -> DataFrame:
    broadcast_seeds = seeds.sparkSession.sparkContext.broadcast(seeds.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = coalesce_batches(batches, limits.task_rows, limits.task_bytes)
        yield from search.run_on_blocks(broadcast_seeds.value, chunks).to_batches()

    # Each task shuffles one list per seed, so fewer, larger partitions reduce shuffle volume.
    coalesced = coalesce_by_size(candidates, _SCAN_BYTES_PER_TASK)
    return search.merge(coalesced.mapInArrow(search_partition, search.schema))


def _cuts_prune(
    seeds: DataFrame,
    candidates: DataFrame,
    space: SpacePartition,
    stock: _Extent,
    nearness: NeighbourConfig,
    limits: SearchLimits,
) -> bool:
    """Check whether cell pruning is effective, based on how many cells sampled seeds would probe."""
    sample = sample_rows(seeds.select("id", GROUP, "vector"), _TRIAL_SEEDS)
    search = _SearchStrategy(nearness, sample.schema, candidates.select("id").schema)
    neighbour_lists = _search_broadcast_seeds(
        sample, candidates.select(sample.columns), search, limits
    )
    max_distance = F.coalesce(F.array_max("neighbours.distance"), F.lit(0.0)).alias(
        "farthest"
    )
    sample_results = neighbour_lists.select(GROUP, "vector", max_distance).toArrow()
    max_probes = min(_MOST_VISITS, _MOST_VISITED_SHARE * stock.rows / space.cell_rows)
    radius = nearness.radius(sample_results["farthest"].to_numpy())
    return not space.visits_exceed(sample_results, radius, nearness.reach, max_probes)


def _search_on_grid(
    seeds: DataFrame, candidates: DataFrame, search: _SearchStrategy, block_rows: int
) -> DataFrame:
    if seeds is not candidates:
        candidates = materialize(candidates.dropDuplicates(["id"]))
    return search.merge(
        on_grid(seeds, candidates, block_rows, search.run_on_blocks, search.schema)
    )


class _CellJoin:
    """Spatially partitioned join, used when neither side is small enough to broadcast."""

    def __init__(
        self,
        candidates: DataFrame,
        search: _SearchStrategy,
        space: SpacePartition,
        task_rows: int,
    ):
        self.spark = candidates.sparkSession
        self.search = search
        self.space, self.task_rows = space, task_rows
        self.placed = materialize(space.packed(candidates))
        self.supply = collect_cell_stats(self.placed, weight=F.col("rows"))
        self.candidates = self._without_surplus_copies(candidates.schema)

    def run(self, seeds: DataFrame | None) -> DataFrame:
        """Return neighbour lists for ``seeds``, or self-join the candidates if it is None."""
        seed_blocks, cell_stats = self.placed, self.supply
        if seeds is not None:
            seed_blocks = materialize(self.space.packed(seeds))
            cell_stats = collect_cell_stats(seed_blocks, weight=F.col("rows"))
        shards = self._shards(cell_stats)
        batches = materialize(self._search_own_cells(seed_blocks, shards))
        settled = unpack_blocks(
            batches.selectExpr("settled AS block"), self.search.schema
        )
        unsettled = batches.where(F.size("visits") > 0)
        return settled.union(
            self._merge(unsettled, self._search_further(unsettled), shards.tasks)
        )

    def _without_surplus_copies(self, schema: StructType) -> DataFrame:
        """Return the candidates, dropping duplicate vectors in skewed cells that cannot make a top-k."""
        skewed = self.supply.filter(pc.field("rows") > 3 * self.space.cell_rows).select(
            [CELL]
        )
        if skewed.num_rows == 0:
            return self.placed
        skewed_cells = F.broadcast(self.spark.createDataFrame(skewed))
        skewed_blocks = self.placed.join(skewed_cells, CELL, "left_semi")
        skewed_points = unpack_blocks(
            skewed_blocks, schema, self.space.codebook
        ).dropDuplicates(["id"])
        key_columns = [
            name for name in (GROUP, "vector", DIVISOR) if name in schema.names
        ]
        retained = top_n_per_group(
            skewed_points, key_columns, ["id"], self.search.nearness.top_n + 1
        )
        other_blocks = self.placed.join(skewed_cells, CELL, "left_anti")
        return other_blocks.unionByName(
            materialize(self.space.packed(retained.drop("rank")))
        )

    def _search_own_cells(
        self, seed_blocks: DataFrame, shards: CellShards
    ) -> DataFrame:
        """Search each seed's own cell and return one row per ``batch`` of seeds.

        ``unsettled`` holds the lists that other cells could still improve, ``travellers`` holds
        their seeds in the same order, and ``visits`` summarizes the cells they need to probe.
        """
        search, space = self.search, self.space
        probe_ddl = f"struct<{CELL}: int, rows: long, farthest: double>"
        blocks_ddl = "settled binary, unsettled binary, travellers binary"
        schema = StructType.fromDDL(
            f"batch long, {blocks_ddl}, visits array<{probe_ddl}>"
        )

        def search_batch(seeds: pa.Table, stock: _CandidateIndex) -> dict:
            neighbours, radius = search.run(seeds, stock)
            needs_probe = np.zeros(seeds.num_rows, bool)
            probe_stats = []
            for cell, seed_idx in space.cells_around(
                seeds, radius, search.nearness.reach
            ):
                needs_probe[seed_idx] = True
                probe_stats.append((cell, len(seed_idx), radius[seed_idx].max()))
            results = search.answers(seeds, neighbours)
            bounded_seeds = seeds.select(["id", GROUP, "vector"]).append_column(
                RADIUS, pa.array(radius)
            )
            return {
                "settled": serialize_block(results.filter(~needs_probe)),
                "unsettled": serialize_block(results.filter(needs_probe)),
                "travellers": serialize_block(
                    space.codebook.encode(bounded_seeds).filter(needs_probe)
                ),
                "visits": probe_stats,
            }

        def search_shard(seed_shard: pa.Table, candidate_shard: pa.Table) -> pa.Table:
            results = []
            if seed_shard.num_rows:
                seeds = space.unpack(seed_shard)
                first_batch_id = seed_shard["_shard"][0].as_py() << 32
                index = _CandidateIndex(space.unpack(candidate_shard), search.nearness)
                for batch_id, row_idx in enumerate(
                    space.nearby_batches(seeds, search.batch_rows), first_batch_id
                ):
                    results.append(
                        {"batch": batch_id, **search_batch(seeds.take(row_idx), index)}
                    )
            return pa.Table.from_pylist(results, to_arrow_schema(schema))

        if seed_blocks is self.placed and not shards.any_split:
            return shards.salted(seed_blocks).applyInArrow(
                lambda cell: search_shard(cell, cell), schema
            )
        replicated_candidates = shards.copied(self.candidates)
        return (
            shards.salted(seed_blocks)
            .cogroup(replicated_candidates)
            .applyInArrow(search_shard, schema)
        )

    def _search_further(self, unsettled: DataFrame) -> DataFrame:
        """Probe other cells within each seed's radius, returning match blocks keyed by source ``batch``."""
        search, space = self.search, self.space
        schema = StructType.fromDDL("batch long, block binary")

        def iter_match_blocks(
            probe_shard: pa.Table, candidate_shard: pa.Table
        ) -> Iterator[dict]:
            seeds = space.unpack(probe_shard)
            index = _CandidateIndex(space.unpack(candidate_shard), search.nearness)
            batch_ids = np.repeat(
                probe_shard["batch"].to_numpy(), probe_shard["rows"].to_numpy()
            )
            for row_idx in space.nearby_batches(seeds, search.batch_rows):
                neighbours = search.run(seeds.take(row_idx), index)[0]
                seed_idx = row_idx[neighbours.value_parent_indices().to_numpy()]
                matches = pa.table(
                    {PLACE: seeds[PLACE].take(seed_idx), "entry": neighbours.flatten()}
                )
                for batch_id, match_idx in group_indices_by_value(
                    batch_ids[seed_idx]
                ).items():
                    yield {
                        "batch": batch_id,
                        "block": serialize_block(matches.take(match_idx)),
                    }

        def search_shard(probe_shard: pa.Table, candidate_shard: pa.Table) -> pa.Table:
            results = (
                list(iter_match_blocks(probe_shard, candidate_shard))
                if probe_shard.num_rows and candidate_shard.num_rows
                else []
            )
            return pa.Table.from_pylist(results, to_arrow_schema(schema))

        probe_stats = unsettled.select(F.inline("visits"))
        max_radius = F.max("farthest").alias("farthest")
        cell_stats = collect_cell_stats(probe_stats, max_radius, weight=F.col("rows"))
        shards = self._shards(cell_stats)
        boundary_candidates = shards.copied(
            self._near_edge(cell_stats.select([CELL, "farthest"]))
        )
        return (
            shards.salted(self._probes(unsettled))
            .cogroup(boundary_candidates)
            .applyInArrow(search_shard, schema)
        )

    def _probes(self, unsettled: DataFrame) -> DataFrame:
        """Build one block of probing seeds for each source batch and target cell."""
        space = self.space
        radius_factor = self.search.nearness.reach

        def build_probe_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                encoded = from_block(row["travellers"])
                batch_id = pa.array([row["batch"].as_py()])
                encoded = encoded.append_column(
                    PLACE, pa.array(np.arange(len(encoded), dtype=np.int32))
                )
                seeds = space.codebook.decode(encoded)
                for cell, seed_idx in space.cells_around(
                    seeds, seeds[RADIUS].to_numpy(), radius_factor
                ):
                    yield build_block_row(cell, encoded.take(seed_idx)).append_column(
                        "batch", batch_id
                    )

        return unsettled.select("batch", "travellers").mapInArrow(
            build_probe_blocks, f"{BLOCKS}, batch long"
        )

    def _near_edge(self, max_radii: pa.Table) -> DataFrame:
        """Keep candidates whose distance to the cell boundary is within the cell's largest probe radius."""
        space = self.space

        def filter_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                encoded = from_block(row["block"])
                near_boundary = (
                    space.locate(space.codebook.decode(encoded))[1]
                    <= row["farthest"].as_py()
                )
                if near_boundary.any():
                    yield build_block_row(
                        row[CELL].as_py(), encoded.filter(near_boundary)
                    )

        probed_blocks = self.candidates.join(
            F.broadcast(self.spark.createDataFrame(max_radii)), CELL
        )
        return probed_blocks.mapInArrow(filter_blocks, BLOCKS)

    def _merge(
        self, unsettled: DataFrame, probe_results: DataFrame, n_partitions: int
    ) -> DataFrame:
        """Merge probe results into the ``unsettled`` lists, keeping the top-k for each seed."""
        search = self.search

        def merge_batch(local_results: pa.Table, match_blocks: pa.Table) -> pa.Table:
            seeds = from_block(local_results["unsettled"][0])
            neighbours = seeds["neighbours"].combine_chunks()
            matches = (
                batch
                for block in match_blocks["block"]
                for batch in from_block(block).to_batches()
            )
            for chunk in coalesce_batches(matches, BATCH_ENTRIES):
                entries = chunk["entry"].combine_chunks()
                neighbours = search.improved(
                    neighbours, chunk[PLACE].to_numpy(), entries
                )
            return search.answers(seeds, neighbours)

        sides = unsettled.select("batch", "unsettled"), probe_results
        local_groups, probe_groups = (
            side.repartition(n_partitions, "batch").groupBy("batch") for side in sides
        )
        return local_groups.cogroup(probe_groups).applyInArrow(
            merge_batch, search.schema
        )

    def _shards(self, cell_stats: pa.Table) -> CellShards:
        return CellShards(self.spark, cell_stats, self.space.cell_rows, self.task_rows)
