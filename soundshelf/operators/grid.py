"""Blocked cross join of seeds and candidates within each group, for when no pair can be pruned.

Both sides are hash-partitioned into blocks by id, and each block is serialized into one row. A tile
pairs one seed block with a stripe of candidate blocks, which its task reads sequentially. A task
therefore holds two blocks at a time, and no row is created per pair, or per seed and block.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soundshelf.operators.joins import join_figures
from soundshelf.operators.space import GROUP
from soundshelf.runtime import materialize_with_count, task_count

STRIPE_BLOCKS = 32
_TILE = (GROUP, "seed_block", "stripe")
_PACKED = f"{GROUP} long, _block long, _seed_blocks long, _stripes long, rows binary"


def on_grid(
    seeds: DataFrame,
    candidates: DataFrame,
    block_rows: int,
    work: Callable[[pa.Table, Iterator[pa.Table]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` to each tile's seed block and candidate blocks, and return the results.

    Both sides need ``id`` and ``_group`` columns. A seed appears in one tile per stripe of its
    group, and always in at least one. Candidates with the same id are in the same block.
    """

    def count_by_group(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(GROUP).agg(F.count("*").alias(name))

    n_blocks = F.ceil(F.coalesce("_candidates", F.lit(1)) / block_rows)
    layout = (
        count_by_group(seeds, "_seeds")
        .join(count_by_group(candidates, "_candidates"), GROUP, "left")
        .withColumn("_seed_blocks", F.ceil(F.col("_seeds") / block_rows))
        .withColumns(
            {
                "_candidate_blocks": n_blocks,
                "_stripes": F.ceil(n_blocks / STRIPE_BLOCKS),
            }
        )
    )
    rows_read = F.expr("_seeds * _stripes + coalesce(_candidates, 0) * _seed_blocks")
    layout, total_rows_read = materialize_with_count(layout, rows_read)

    def build_blocks(df: DataFrame, count_col: str) -> DataFrame:
        columns = df.columns

        def serialize_block(rows: pa.Table) -> pa.Table:
            metadata = rows.select([GROUP, "_block", "_seed_blocks", "_stripes"]).slice(
                0, 1
            )
            return metadata.append_column(
                "rows", pa.array([_serialize_rows(rows.select(columns))])
            )

        with_layout = join_figures(df, layout, GROUP, spread_by="id")
        bucketed = with_layout.withColumn(
            "_block", F.pmod(F.xxhash64("id"), F.col(count_col))
        )
        return bucketed.groupBy(GROUP, "_block").applyInArrow(serialize_block, _PACKED)

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def assign_tiles(
        df: DataFrame, seed_block: Column, stripe: Column, order: int
    ) -> DataFrame:
        keys = (
            seed_block.alias("seed_block"),
            stripe.alias("stripe"),
            F.lit(order).alias("turn"),
        )
        return df.select(GROUP, *keys, "rows")

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, tile in groupby(rows, lambda row: [row[name].as_py() for name in _TILE]):
            tables = (
                pa.ipc.open_stream(row["rows"].as_py()).read_all() for row in tile
            )
            yield from work(next(tables), tables).to_batches()

    seed_tiles = assign_tiles(
        build_blocks(seeds, "_seed_blocks"),
        F.col("_block"),
        explode_range("_stripes"),
        0,
    )
    candidate_blocks = build_blocks(candidates, "_candidate_blocks")
    candidate_tiles = assign_tiles(
        candidate_blocks,
        explode_range("_seed_blocks"),
        F.expr(f"_block div {STRIPE_BLOCKS}"),
        1,
    )
    n_tasks = task_count(
        seeds.sparkSession, total_rows_read, STRIPE_BLOCKS * block_rows
    )
    tiles = (
        seed_tiles.union(candidate_tiles)
        .repartition(n_tasks, *_TILE)
        .sortWithinPartitions(*_TILE, "turn")
    )
    return tiles.mapInArrow(process_tiles, schema)


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()
