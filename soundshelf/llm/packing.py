"""Bin-pack tokenized documents into training sequences, splitting only those that are too long."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.kernels.arrays import coalesce_batches
from soundshelf.llm.bin_completion import EXTRA_SEARCH_STEPS, lower_bound, pack_items
from soundshelf.llm.scratch import materialize_to_table
from soundshelf.llm.texts import Ragged, sizes_to_offsets, positions_within_lists
from soundshelf.llm.tokenizing import (
    Encoder,
    TokenizerSpec,
    partition_for_encoding,
    text_slices,
    append_end_id,
)
from soundshelf.runtime import collect_bounded, release_freed_memory, session_setting

SEQUENCE_TOKENS = 1024
POOL_PIECES = 2**15
# Encode in small batches: packing usually runs last, when executor memory usage is highest.
_TEXT_BYTES_PER_BATCH = 4 * 2**20
# Keep input Arrow batches small too, since both the JVM and Python hold several copies of each.
_SMALL_BATCH_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    _TEXT_BYTES_PER_BATCH // 2,
)


class PackingGap(NamedTuple):
    """The number of sequences in a packing, and a lower bound for any packing of its pieces."""

    n_sequences: int
    lower_bound: int


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split them into rows of at most ``capacity`` ids.

    The columns are ``doc_id``, zero-based ``piece``, ``start``, ``length`` and binary ``ids``. Only
    documents longer than ``capacity`` are split, and every piece after the first is full. A null
    text is treated as empty and yields one piece holding only ``end_id``. Duplicate rows are each
    split, null ``doc_id`` values are preserved, and other columns are ignored.
    """
    spec = TokenizerSpec.from_file(tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        encoder = Encoder(spec)
        for rows in text_slices(batches, _TEXT_BYTES_PER_BATCH):
            release_freed_memory()
            ids = append_end_id(encoder.encode(rows["text"]), end_id)
            n_pieces = -(-ids.sizes // capacity)
            doc_indices = np.repeat(np.arange(len(rows)), n_pieces)
            piece_indices = positions_within_lists(n_pieces)
            ends = (
                ids.sizes[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": Ragged(ids.values, sizes_to_offsets(lengths)).to_binary(),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return partition_for_encoding(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int | None = POOL_PIECES,
    spare_steps: int | None = EXTRA_SEARCH_STEPS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    A full piece forms its own sequence and is not shuffled. The rest are hash-partitioned into
    pools of about ``pool_pieces``, so every pool has the corpus's length distribution even if its
    sources are skewed. Each pool is packed by :mod:`.bin_completion`. Pieces of equal length are
    interchangeable. All columns are preserved, except that existing ``sequence_id`` and ``offset``
    columns are overwritten. A ``length`` outside 1 to ``capacity`` raises an error, and empty input
    returns no rows.

    If ``spare_steps`` is None, every pool is searched exhaustively. If ``pool_pieces`` is also
    None, all short pieces are packed in one task and the result is optimal. This is only practical
    for small inputs; for large ones, :func:`compute_packing_gap` bounds the optimality gap.
    """
    input_df = pieces.drop("sequence_id", "offset")
    # Each piece starts in its own sequence. Materialize the ids to keep them stable across retries.
    initial_columns = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    }
    with session_setting(pieces.sparkSession, *_SMALL_BATCH_CONF):
        with_ids = materialize_to_table(input_df.withColumns(initial_columns), "pieces")
    is_full = F.col("length").eqNullSafe(capacity)
    short_pieces = with_ids.filter(~is_full)
    n_pools = (
        1
        if pool_pieces is None
        else max(1, math.ceil(short_pieces.count() / pool_pieces))
    )

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in coalesce_batches(batches, rows=math.inf):
            lengths = pool["length"].fill_null(0).to_numpy()
            if lengths.min() < 1 or lengths.max() > capacity:
                raise ValueError(f"the length of a piece must be from 1 to {capacity}")
            first_indices, offsets = pack_items(lengths, capacity, spare_steps)
            columns = pool.columns[:-2] + [
                pool["sequence_id"].take(first_indices),
                pa.array(offsets),
            ]
            yield from pa.table(columns, schema=pool.schema).to_batches()

    pool_id = F.pmod(F.hash("sequence_id"), F.lit(n_pools))
    pools = short_pieces.repartitionById(n_pools, pool_id).sortWithinPartitions(
        "sequence_id"
    )
    return with_ids.filter(is_full).union(pools.mapInArrow(pack_pool, with_ids.schema))


def compute_packing_gap(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> PackingGap:
    """Return the sequence count of a :func:`pack_pieces` result and its single-pool lower bound."""
    by_length = packed.groupBy("length").agg(
        F.count("*"), F.count_if(F.col("offset") == 0)
    )
    counts = np.zeros(capacity + 1, np.int64)
    n_sequences = 0
    for length, n_pieces, n_sequence_starts in collect_bounded(
        by_length, capacity, "lengths"
    ):
        counts[length], n_sequences = n_pieces, n_sequences + n_sequence_starts
    return PackingGap(n_sequences, lower_bound(counts))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, piece ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
