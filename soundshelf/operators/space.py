"""Spatial partitioning of vectors, analogous to range partitioning on a single column."""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soundshelf.kernels.arrays import (
    coalesce_batches,
    chunk_indices_by_value,
    to_matrix,
)
from soundshelf.kernels.blocks import Codebook, from_block, serialize_block
from soundshelf.kernels.boxes import Boxes
from soundshelf.kernels.cells import Cells
from soundshelf.runtime import materialize, task_count

GROUP, CELL = "_group", "_cell"
# If present, a row's effective vector is its vector divided by this. Blocks store it unscaled.
DIVISOR = "_divisor"
BLOCKS = f"{CELL} int, rows long, block binary"

# Broadcasting the splits costs 32 bytes per cell. Beyond this many cells, cell size grows instead.
MAX_CELLS = 2**22
# Approximate size limit for the cell counts and bounding boxes that are collected and broadcast.
MAX_BOX_BYTES = 64 * 2**20
# Each pass splits a cell into about FAN_OUT cells, sampling SAMPLE_PER_CELL points for each.
FAN_OUT = 1024
SAMPLE_PER_CELL = 64
# Wider vectors are partitioned on their leading coordinates, which still lower-bound distances.
MAX_WIDTH = 128
# Per-task buffer limits for packing. Beyond MAX_BLOCK_KEYS keys, blocks would hold only a few rows.
_PACKED_ROWS = 2**18
_PACKED_BYTES = 24 * 2**20
MAX_BLOCK_KEYS = 4096
_SHARDS_PER_TASK, _BLOCKS_PER_CELL = 4, 4


class SpacePartition(NamedTuple):
    """Broadcast splits that partition rows with a ``vector`` and an integer ``_group``."""

    cuts: Broadcast
    width: int
    cell_rows: int
    codebook: Codebook

    def place(self) -> Column:
        """Return a struct of each row's ``cell`` and ``depth`` (distance to the nearest split)."""

        @F.arrow_udf("struct<cell: int, depth: double>")
        def locate(groups: pa.Array, vectors: pa.Array) -> pa.Array:
            points = _coordinates(groups, vectors, self.width)
            cells_and_depths = Cells(*self.cuts.value).locate_with_depth(points)
            return pa.StructArray.from_arrays(cells_and_depths, ["cell", "depth"])

        return locate(GROUP, "vector")

    def locate(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return cells and depths as in :meth:`place`, for in-memory Arrow rows."""
        rows = _apply_divisor_to_batch(rows)
        points = _coordinates(rows[GROUP], rows["vector"], self.width)
        return Cells(*self.cuts.value).locate_with_depth(points)

    def packed(self, points: DataFrame) -> DataFrame:
        """Pack the points into ``BLOCKS`` rows, each holding points from a single cell."""
        n_cells = np.count_nonzero(Cells(*self.cuts.value).low == 0)
        if n_cells > MAX_BLOCK_KEYS:
            tasks = task_count(points.sparkSession, n_cells, _SHARDS_PER_TASK)
            points = (
                points.withColumn(CELL, self.place().cell)
                .repartition(tasks, CELL)
                .drop(CELL)
            )
        block_rows = math.ceil(self.cell_rows / _BLOCKS_PER_CELL)
        return pack_blocks(
            points, self.codebook, lambda rows: self.locate(rows)[0], block_rows
        )

    def unpack(self, blocks: pa.Table) -> pa.Table:
        """Decode the points in one or more rows of :meth:`packed`."""
        encoded = pa.concat_tables(map(from_block, blocks["block"]))
        return _apply_divisor_to_batch(self.codebook.decode(encoded.combine_chunks()))

    def nearby_batches(self, rows: pa.Table, most: int) -> list[np.ndarray]:
        """Group the row indices into batches of up to ``most`` nearby points."""
        points = _coordinates(rows[GROUP], rows["vector"], self.width)
        cell_ids = Cells.fit(points, most, grouped=True).locate(points)
        return [indices for _, indices in chunk_indices_by_value(cell_ids, most)]

    def cells_around(
        self, rows: pa.Table, radius: np.ndarray, reach: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate cell with the rows outside it that need to search it.

        A cell is a candidate if it may hold points of the row's group within ``radius``.
        """
        points = _coordinates(rows[GROUP], rows["vector"], self.width)
        return Cells(*self.cuts.value).around(points, radius, reach)

    def visits_exceed(
        self, rows: pa.Table, radius: np.ndarray, reach: float, most: float
    ) -> bool:
        """Return whether :meth:`cells_around` averages more than ``most`` cells per row."""
        totals = accumulate(
            len(indices) for _, indices in self.cells_around(rows, radius, reach)
        )
        return any(total > most * rows.num_rows for total in totals)


def partition_space(
    points: DataFrame,
    n_rows: int,
    width: int,
    cell_rows: int,
    fan_out: int = FAN_OUT,
    along_gaps: bool = False,
) -> SpacePartition:
    """Choose splits that leave at most about ``cell_rows`` distinct vectors in each cell.

    The first splits are fitted on a collected sample of ``fan_out * SAMPLE_PER_CELL`` points. While
    the cells are still too large, each is subdivided in its own task from a sample of the same
    size. No machine ever holds more than that, and three passes scale to a trillion rows.
    """
    sc = points.sparkSession.sparkContext
    width = min(width, MAX_WIDTH)
    cell_rows = max(cell_rows, math.ceil(2 * n_rows / MAX_CELLS))

    def sample_points(rows_per_cell: int) -> DataFrame:
        fraction = min(1.0, SAMPLE_PER_CELL / rows_per_cell)
        truncated = F.slice("vector", 1, width).alias("vector")
        divisor_cols = {DIVISOR} & {*points.columns}
        return points.sample(fraction, seed=rows_per_cell).select(
            GROUP, truncated, *divisor_cols
        )

    def fit_cells(sample: pa.Table) -> Cells:
        coordinates = _coordinates(sample[GROUP], sample["vector"], width)
        return Cells.fit(
            coordinates, SAMPLE_PER_CELL, grouped=True, along_gaps=along_gaps
        )

    def subdivide(sample: pa.Table) -> pa.Table:
        tree = fit_cells(sample)
        return pa.table(
            {
                "cell": sample["cell"][:1],
                "axis": [tree.axis],
                "cut": [tree.cut],
                "low": [tree.low],
            }
        )

    current_cell_rows = max(cell_rows, math.ceil(n_rows / fan_out))
    sample = sample_points(current_cell_rows).toArrow()
    cells = fit_cells(_apply_divisor_to_batch(sample))
    codebook = Codebook.fit(sample["vector"])
    space = SpacePartition(
        sc.broadcast(tuple(cells)), width, current_cell_rows, codebook
    )
    while current_cell_rows > cell_rows:
        current_cell_rows = max(cell_rows, math.ceil(current_cell_rows / fan_out))
        subtrees = (
            apply_divisor(sample_points(current_cell_rows))
            .distinct()
            .withColumn("cell", space.place().cell)
            .groupBy("cell")
            .applyInArrow(
                subdivide,
                "cell int, axis array<int>, cut array<double>, low array<int>",
            )
            .toArrow()
        )
        cells = cells.subdivided(
            {
                cell.as_py(): Cells(
                    *(array.values.to_numpy() for array in arrays), True
                )
                for cell, *arrays in zip(*subtrees.columns)
            }
        )
        space = SpacePartition(
            sc.broadcast(tuple(cells)), width, current_cell_rows, codebook
        )
    return space


def apply_divisor(points: DataFrame) -> DataFrame:
    """Divide each vector by the ``DIVISOR`` column, if present, and drop that column."""
    if DIVISOR not in points.columns:
        return points
    # Inside a lambda, the divisor expression would be re-evaluated for every coordinate.
    divisors = F.array_repeat(DIVISOR, F.size("vector"))
    vector = F.zip_with("vector", divisors, lambda x, divisor: F.try_divide(x, divisor))
    return points.withColumn("vector", vector).drop(DIVISOR)


def pack_blocks(
    points: DataFrame,
    codebook: Codebook | None,
    key_fn: Callable[[pa.RecordBatch], np.ndarray],
    block_rows: int,
) -> DataFrame:
    """Pack each task's points by key into ``BLOCKS`` of up to ``block_rows``, without a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed = (batch.append_column("_key", key_fn(batch)) for batch in batches)
        if codebook is not None:
            keyed = map(codebook.encode, keyed)
        for chunk in coalesce_batches(keyed, _PACKED_ROWS, _PACKED_BYTES):
            rows = chunk.drop_columns("_key").combine_chunks()
            for key, indices in chunk_indices_by_value(
                chunk["_key"].to_numpy(), block_rows
            ):
                yield build_block_row(key, rows.take(indices))

    return points.mapInArrow(pack, BLOCKS)


def build_block_row(cell: int, rows: pa.Table) -> pa.RecordBatch:
    """Serialize ``rows`` into a single row with the ``BLOCKS`` schema."""
    cells = pa.array([cell], pa.int32())
    return pa.record_batch(
        {CELL: cells, "rows": [rows.num_rows], "block": [serialize_block(rows)]}
    )


def unpack_blocks(
    blocks: DataFrame, schema: StructType, codebook: Codebook | None = None
) -> DataFrame:
    """Deserialize the ``block`` column into rows, decoding vectors with ``codebook`` if given."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            from_block(block) for batch in batches for block in batch["block"]
        ):
            yield from (
                rows if codebook is None else codebook.decode(rows)
            ).to_batches()

    return blocks.select("block").mapInArrow(unpack, schema.toNullable())


def collect_cell_stats(
    df: DataFrame, *figures: Column, weight: Column | int = 1
) -> pa.Table:
    """Collect the weighted row count and the aggregates in ``figures`` per non-empty ``_cell``.

    The result has at most ``MAX_CELLS`` rows.
    """
    return df.groupBy(CELL).agg(F.sum(F.lit(weight)).alias("rows"), *figures).toArrow()


class BoundedCells(NamedTuple):
    """Materialized points with their ``_cell``, the cell bounding boxes, and the target size."""

    points: DataFrame
    boxes: Boxes
    cell_rows: int


def partition_into_bounded_cells(points: DataFrame, cell_rows: int) -> BoundedCells:
    """Partition points into cells of ``cell_rows``, or larger ones to fit ``MAX_BOX_BYTES``."""
    n_rows, width = points.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    # Allow for half-full cells and one internal node per cell.
    box_bytes = 4 * (16 * width + 28)
    cell_rows = max(cell_rows, math.ceil(n_rows * box_bytes / MAX_BOX_BYTES))
    space = partition_space(points, n_rows, width, cell_rows)
    assigned = materialize(points.withColumn(CELL, space.place().cell))

    def box_corner(agg_name: str) -> Column:
        values = (
            f"{agg_name}(coalesce(get(vector, {axis}), 0D))" for axis in range(width)
        )
        return F.expr(f"array({', '.join(values)})")

    stats = collect_cell_stats(
        assigned, F.min(GROUP), F.max(GROUP), box_corner("min"), box_corner("max")
    ).columns
    arrays = [column.to_numpy() for column in stats[:4]] + [
        to_matrix(c, width) for c in stats[4:]
    ]
    return BoundedCells(
        assigned, Boxes.over(Cells(*space.cuts.value).low, *arrays), space.cell_rows
    )


class CellShards:
    """Groups blocks by cell, sharding cells whose row count in ``load`` is too large for one task.

    Shards are numbered by size and assigned to tasks round-robin, which balances better than hash
    partitioning.
    """

    def __init__(
        self, spark: SparkSession, load: pa.Table, cell_rows: int, task_rows: int
    ):
        load = load.sort_by("rows")
        ideal_shards = load["rows"].to_numpy() / min(task_rows, 2 * cell_rows)
        n_shards = np.maximum(np.rint(ideal_shards), 1).astype(np.int32)
        shard_offsets = n_shards.cumsum(dtype=np.int32) - n_shards
        layout = {CELL: load[CELL], "_shards": n_shards, "_first": shard_offsets}
        self.any_split = bool((n_shards > 1).any())
        self.tasks = task_count(spark, int(n_shards.sum()), _SHARDS_PER_TASK)
        self._cells = F.broadcast(spark.createDataFrame(pa.table(layout)))

    def salted(self, df: DataFrame) -> GroupedData:
        """Group by shard, assigning each ``block`` to one of its cell's shards by content hash."""
        return self._grouped(df, F.pmod(F.hash("block"), F.col("_shards")))

    def copied(self, df: DataFrame) -> GroupedData:
        """Group by shard, replicating each block to all of its cell's shards."""
        return self._grouped(df, F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)))

    def _grouped(self, df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(self._cells, CELL).withColumn("_salt", salt)
        shards = salted.select(*df.columns, F.expr("_first + _salt")).toDF(
            *df.columns, "_shard"
        )
        return shards.repartitionById(self.tasks, "_shard").groupBy("_shard")


def _apply_divisor_to_batch(
    rows: pa.Table | pa.RecordBatch,
) -> pa.Table | pa.RecordBatch:
    """Apply the equivalent of :func:`apply_divisor` to in-memory Arrow rows."""
    if DIVISOR not in rows.column_names:
        return rows
    sizes = pc.list_value_length(rows["vector"]).to_numpy()
    values = pc.list_flatten(rows["vector"]).to_numpy() / np.repeat(
        rows[DIVISOR].to_numpy(), sizes
    )
    vectors = pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), values)
    rows = rows.drop_columns(DIVISOR)
    return rows.set_column(rows.schema.get_field_index("vector"), "vector", vectors)


def _coordinates(groups: pa.Array, vectors: pa.Array, width: int) -> np.ndarray:
    return np.column_stack(
        [groups.to_numpy().astype(np.float64), to_matrix(vectors, width)]
    )
