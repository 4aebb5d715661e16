"""Read and write token ids as compact binary files, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus frequency rank, so that most fit in one byte. Each rank takes
one to four bytes, with its length stored separately as two bits of a control byte (Stream VByte;
Lemire, Kurz and Rupp, 2018). A control byte thus identifies which of the sixteen bytes of four
32-bit integers are stored, and decoding is one table lookup and one scatter.

The output directory contains:

- ``shards/``, the binary files;
- ``ranks``, a Parquet table mapping each ``rank`` to its ``id`` and ``count``;
- ``manifest``, a Parquet table that lists the shards in order and is written last. Unlisted shards,
  such as orphans from a lost executor or an earlier run, are not part of the corpus.

A shard consists of ``MAGIC``, a four-byte document count, one ``ENTRY`` per document, all control
bytes and all data bytes. Integers are little-endian. Each document is padded with rank 0 to a
multiple of four ids, so it starts on a control byte and can be decoded independently.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.kernels.arrays import coalesce_batches
from soundshelf.llm.id_ranges import assign_ranges, compute_range_upper_bounds
from soundshelf.llm.scratch import open_store, stored_meanwhile
from soundshelf.llm.texts import (
    Ragged,
    sizes_to_offsets,
    positions_within_lists,
    slices_by_size,
    slices_by_weight,
)
from soundshelf.llm.tokenizing import TOKEN_ID_DTYPE
from soundshelf.operators.ordering import with_running_totals
from soundshelf.runtime import (
    collect_bounded,
    shuffle_tasks,
    create_small_df,
    task_count,
)
from soundshelf.sources import files
from soundshelf.sources.tables import write_table

MAGIC = b"SVB1"
ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
SHARD_BYTES = 32 * 2**20
MAX_VOCABULARY = 2**21
_TOKENS_PER_TASK = 100_000_000
_TOKENS_AT_ONCE = 2**20

# Lookup tables by control byte: the byte lengths of its four integers, and a mask of stored bytes.
_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1
_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def write_token_files(
    tokens: DataFrame, output_dir: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Write rows of ``doc_id`` and ``ids``, as returned by :func:`~.tokenizing.tokenize`.

    Rows are never split, truncated or deduplicated. Rows with a null ``doc_id`` sort first, and
    ties on ``doc_id`` are broken by content. Null ``ids`` are treated as empty. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    with stored_meanwhile(
        tokens.select(F.col("doc_id").cast("long"), "ids"), "tokens"
    ) as staged:
        _write_ranked_tokens(staged, output_dir, shard_bytes)


def _write_ranked_tokens(tokens: DataFrame, output_dir: str, shard_bytes: int) -> None:
    spark = tokens.sparkSession
    counts = _count_token_ids(tokens)
    rank_to_id = np.array([token_id for token_id, _ in counts], np.int64)
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, TOKEN_ID_DTYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    n_tasks = task_count(spark, sum(count for _, count in counts), _TOKENS_PER_TASK)
    upper_bounds = compute_range_upper_bounds(
        tokens, max(n_tasks, shuffle_tasks(spark))
    )
    sorted_docs = (
        _encode_documents(tokens, id_to_rank, upper_bounds)
        .repartitionById(len(upper_bounds), "part")
        .sortWithinPartitions("doc_id", "n_tokens", "control", "data")
    )
    shards = _write_shards(
        sorted_docs, files.qualify_path(spark, f"{output_dir}/shards"), shard_bytes
    )
    manifest = with_running_totals(shards, [], ["part", "number"], F.col("n_tokens"))
    ranks = [(rank, *pair) for rank, pair in enumerate(counts)]
    write_table(
        create_small_df(spark, ranks, "rank long, id long, count long"),
        output_dir,
        "ranks",
    )
    write_table(
        manifest.drop("total").withColumnRenamed("before", "start"),
        output_dir,
        "manifest",
    )


def read_token_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``ids`` and ``start`` (its token offset in the corpus)."""
    ranks_df = spark.read.parquet(f"{output_dir}/ranks").select("rank", "id")
    rank_to_id = np.array(
        [row.id for row in sorted(collect_bounded(ranks_df, MAX_VOCABULARY, "ids"))],
        TOKEN_ID_DTYPE,
    )
    shard_dir = files.qualify_path(spark, f"{output_dir}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_store(shard_dir)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(f"{base_path}/{shard['file']}") as source:
                content = source.read()
            start = shard["start"]
            for entries, (ranks, offsets) in decode_shard(content):
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": start + offsets[:-1],
                        "ids": Ragged(rank_to_id.take(ranks), offsets).to_binary(),
                    }
                )
                start += offsets[-1]

    manifest = spark.read.parquet(f"{output_dir}/manifest")
    n_tasks = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    shards = manifest.repartitionById(n_tasks, "part").select("file", "start")
    return shards.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def encode_numbers(lists: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each list of 32-bit integers as Stream VByte control bytes and data bytes."""
    padding = -lists.sizes % 4
    values = np.insert(lists.values, np.repeat(lists.offsets[1:], padding), 0)
    length_codes = sum(
        (values >= 256**length).view(np.uint8) for length in (1, 2, 3)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = values.view(np.uint8).compress(_STORED.take(control, axis=0).ravel())
    offsets = sizes_to_offsets((lists.sizes + padding) // 4)
    return Ragged(control, offsets), Ragged(
        data, sizes_to_offsets(_LENGTHS.sum(axis=1)[control])[offsets]
    )


def decode_numbers(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Decode Stream VByte control bytes and data bytes into lists of the given sizes."""
    buffer = np.zeros(16 * len(control), np.uint8)
    buffer[np.flatnonzero(_STORED.take(control, axis=0))] = data
    padding = -sizes % 4
    padded_ends = np.repeat(np.cumsum(sizes + padding), padding)
    values = np.delete(
        buffer.view(TOKEN_ID_DTYPE), padded_ends - 1 - positions_within_lists(padding)
    )
    return Ragged(values, sizes_to_offsets(sizes))


def decode_shard(content: bytes) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Decode a shard, yielding document entries and their token ranks in batches."""
    if content[:4] != MAGIC:
        raise ValueError("not a token shard")
    entries = np.frombuffer(content, ENTRY, int.from_bytes(content[4:8], "little"), 8)
    sizes = entries["n_tokens"].astype(np.int64)
    control_offsets = 8 + entries.nbytes + sizes_to_offsets((sizes + 3) // 4)
    data_offsets = control_offsets[-1] + sizes_to_offsets(entries["n_bytes"])
    if data_offsets[-1] != len(content):
        raise ValueError("a token shard is not as long as its entries say")
    buffer = np.frombuffer(content, np.uint8)
    for chunk in slices_by_weight(sizes, _TOKENS_AT_ONCE):
        control, data = (
            buffer[pos[chunk.start] : pos[chunk.stop]]
            for pos in (control_offsets, data_offsets)
        )
        yield entries[chunk], decode_numbers(control, data, sizes[chunk])


def _count_token_ids(tokens: DataFrame) -> list[tuple[int, int]]:
    """Return ``(id, count)`` for every token id, sorted by descending count, then ascending id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(MAX_VOCABULARY, np.int64)
        for batch in batches:
            for chunk in slices_by_size(batch["ids"], 4 * _TOKENS_AT_ONCE):
                ids = Ragged.from_binary(batch["ids"][chunk], TOKEN_ID_DTYPE).values
                if ids.max(initial=0) >= MAX_VOCABULARY:
                    raise ValueError(f"ids must be below {MAX_VOCABULARY:,}")
                chunk_counts = np.bincount(ids)
                totals[: len(chunk_counts)] += chunk_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    rows = collect_bounded(
        partial_counts.groupBy("id").sum("count"), MAX_VOCABULARY, "distinct ids"
    )
    return sorted(map(tuple, rows), key=lambda row: (-row[1], row[0]))


def _encode_documents(
    tokens: DataFrame, id_to_rank: np.ndarray, upper_bounds: np.ndarray
) -> DataFrame:
    """Encode documents in their on-disk format, which also minimises shuffle size."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(batch["ids"]):
                doc_ids = batch["doc_id"][chunk]
                ids = Ragged.from_binary(batch["ids"][chunk], TOKEN_ID_DTYPE)
                control, data = encode_numbers(
                    Ragged(id_to_rank.take(ids.values), ids.offsets)
                )
                yield pa.record_batch(
                    {
                        "part": assign_ranges(doc_ids, upper_bounds),
                        "doc_id": doc_ids,
                        "n_tokens": ids.sizes,
                        "control": control.to_binary(),
                        "data": data.to_binary(),
                    }
                )

    schema = "part int, doc_id long, n_tokens long, control binary, data binary"
    return tokens.mapInArrow(encode_partition, schema)


def _write_shards(
    sorted_docs: DataFrame, shard_dir: str, shard_bytes: int
) -> DataFrame:
    """Write each range partition as shards. File names are unique to each task attempt."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_store(shard_dir)
        fs.create_dir(base_path)
        sub_batches = (
            b[chunk]
            for b in batches
            for chunk in slices_by_size(b["data"], shard_bytes // 8)
        )
        for shard_idx, rows in enumerate(
            coalesce_batches(sub_batches, rows=shard_bytes, size=shard_bytes)
        ):
            partition_id = rows["part"][0].as_py()
            file_name = f"{partition_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex}.svb"
            control = Ragged.from_binary(rows["control"])
            data = Ragged.from_binary(rows["data"])
            entries = np.empty(len(rows), ENTRY)
            entries["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
            entries["has_id"] = rows["doc_id"].is_valid().to_numpy()
            entries["n_tokens"], entries["n_bytes"] = (
                rows["n_tokens"].to_numpy(),
                data.sizes,
            )
            with fs.open_output_stream(f"{base_path}/{file_name}") as sink:
                sink.write(MAGIC + len(rows).to_bytes(4, "little") + entries.tobytes())
                sink.write(control.values)
                sink.write(data.values)
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "number": [shard_idx],
                    "file": [file_name],
                    "n_docs": [len(rows)],
                    "n_tokens": [int(entries["n_tokens"].sum())],
                }
            )

    schema = "part int, number long, file string, n_docs long, n_tokens long"
    return sorted_docs.mapInArrow(write_partition, schema)
