"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are first partitioned by content hash in a Spark shuffle. Buckets that are still too large
for memory are recursively partitioned into spill files with a different hash. Buckets that fit are
deduplicated in an open-addressing hash table, which merges records only if their full content
matches. The same table runs map-side before the shuffle, so a heavily duplicated text produces one
record per task.

Texts are duplicates if they are identical after lower-casing A-Z, with null treated as empty. Among
duplicates, the row with the largest ``doc_id`` is kept. Null ids sort lowest.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from soundshelf.kernels.arrays import coalesce_batches, group_indices_by_value
from soundshelf.llm.scratch import open_store, new_scratch_path
from soundshelf.llm.texts import (
    Ragged,
    to_contiguous_array,
    run_starts,
    sha256_digests,
    slices_by_size,
)
from soundshelf.operators.joins import skew_join
from soundshelf.runtime import (
    input_bytes,
    materialize,
    release_freed_memory,
    shuffle_tasks,
    task_count,
)

TABLE_BYTES = 32 * 2**20
FAN_OUT = 16
_INPUT_BYTES_PER_TASK = 256 * 2**20


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return one row per distinct text, preserving all input columns regardless of their names.

    If rows share both id and text, exactly one is kept. Empty input gives empty output.

    Args:
        table_bytes: Maximum bucket size to deduplicate in memory. A single text may exceed this
            limit.
    """
    temp_names = [f"column_{index}" for index in range(len(docs.columns))]
    temp_names[docs.columns.index("text")] = "text"
    doc_id = (
        F.col(temp_names[docs.columns.index("doc_id")]).cast("long").alias("doc_id")
    )
    deduplicated = _merge_duplicates(
        docs.toDF(*temp_names).select("*", doc_id), table_bytes
    )
    return deduplicated.select(*temp_names).toDF(*docs.columns)


def find_duplicate_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Duplicates are grouped as in :func:`drop_exact_duplicates`. The results are joined back on the
    SHA-256 of the lower-cased text, which avoids collecting a group's rows in one task. Repeated
    rows are each counted and returned, with identical results. Other columns are ignored.
    """
    records = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    digest = F.arrow_udf(_hash_texts, "binary")("text").alias("digest")
    groups = _merge_duplicates(records, table_bytes).filter("copies > 1")
    group_lookup = groups.select("digest", F.col("doc_id").alias("survivor"), "copies")
    doc_digests = materialize(records.select("doc_id", digest))
    keep_id = F.coalesce("survivor", "doc_id")
    return skew_join(
        doc_digests, group_lookup, "digest", spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def merge_without_spilling(
    batches: Iterable[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.Table]:
    """Partially deduplicate in memory, buffering the most frequent texts until the input ends."""
    buffered = []
    for chunk in _iter_chunks(batches, table_bytes):
        merged = merge_equal(pa.concat_tables([*buffered, chunk])).sort_by(
            [("copies", "descending")]
        )
        n_buffered = np.count_nonzero(merged["copies"].to_numpy() > 1)
        while n_buffered > 1 and merged[:n_buffered].nbytes > table_bytes // 4:
            n_buffered //= 2
        buffered = [merged.take(np.arange(n_buffered))]
        yield merged[n_buffered:]
    yield from buffered


def grace_merge(
    batches: Iterable[pa.RecordBatch], spill_dir: str, table_bytes: int, depth: int = 0
) -> Iterator[pa.RecordBatch]:
    """Fully deduplicate one bucket, keeping about ``table_bytes`` of records in memory at a time.

    Each call spills to a unique directory, so multiple attempts of a task cannot collide.
    """
    chunks = _iter_chunks(batches, table_bytes)
    merged = None
    for chunk in chunks:
        merged = merge_equal(
            chunk if merged is None else pa.concat_tables([merged, chunk])
        )
        if merged.nbytes > table_bytes and len(merged) > 1:
            break
    else:
        yield from [] if merged is None else merged.to_batches()
        return

    fs, temp_dir = open_store(f"{spill_dir}/{uuid.uuid4().hex}")
    fs.create_dir(temp_dir)
    try:
        with ExitStack() as stack:
            writers = {}
            for merged in chain([merged], map(merge_equal, chunks)):
                buckets = (
                    content_hashes(_normalize_texts(merged["text"]), seed=depth + 1)
                    % FAN_OUT
                )
                for bucket, rows in group_indices_by_value(buckets).items():
                    if bucket not in writers:
                        sink = fs.open_output_stream(f"{temp_dir}/{bucket}", "zstd")
                        writer = pa.ipc.new_stream(
                            stack.enter_context(sink), merged.schema
                        )
                        writers[bucket] = stack.enter_context(writer)
                    writers[bucket].write_table(merged.take(rows))
        del chunk, merged
        for bucket in writers:
            with fs.open_input_stream(f"{temp_dir}/{bucket}", "zstd") as source:
                spilled = pa.ipc.open_stream(source)
                yield from grace_merge(spilled, spill_dir, table_bytes, depth + 1)
    finally:
        fs.delete_dir(temp_dir)


def merge_equal(records: pa.Table) -> pa.Table:
    """Keep the record with the largest id in each duplicate group, summing ``copies``."""
    content = _normalize_texts(records["text"])
    group_ids = table_entries(content, content_hashes(content, seed=0))
    ids = records["doc_id"]
    order = np.lexsort(
        (ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(), group_ids)
    )[::-1]
    group_starts = np.flatnonzero(run_starts(group_ids[order]))
    copies = np.add.reduceat(records["copies"].to_numpy()[order], group_starts)
    index = records.schema.get_field_index("copies")
    return records.take(order[group_starts]).set_column(
        index, records.field(index), pa.array(copies)
    )


def table_entries(content: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Map each row to a representative row with equal content, using a linear-probing hash table.

    Probing is vectorized across rows. Hashes only pick the slot and skip comparisons that would
    fail; equality is always checked on the content.
    """
    table = np.full(2 * len(hashes) + 1, -1)
    representatives = np.empty(len(hashes), np.int64)
    rows = np.arange(len(hashes))
    slots = (hashes % len(table)).astype(np.int64)
    while len(rows):
        is_empty = table[slots] < 0
        table[slots[is_empty]] = rows[is_empty]
        stored_rows = table[slots]
        resolved = stored_rows == rows
        same_hash = ~resolved & (hashes[stored_rows] == hashes[rows])
        same_content = pc.equal(
            content.take(stored_rows[same_hash]), content.take(rows[same_hash])
        )
        resolved[same_hash] = same_content.to_numpy(zero_copy_only=False)
        representatives[rows[resolved]] = stored_rows[resolved]
        rows = rows[~resolved]
        slots = (slots[~resolved] + 1) % len(table)
    return representatives


def content_hashes(content: pa.Array, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each value. Different seeds give independent hashes."""
    data, offsets = Ragged.from_binary(content)
    hashes = (
        xxh3_64_intdigest(data[start:end], seed)
        for start, end in pairwise(offsets.tolist())
    )
    return np.fromiter(hashes, np.uint64, len(content))


def _merge_duplicates(records: DataFrame, table_bytes: int) -> DataFrame:
    """Return one record per distinct text, with its ``digest`` and group size in ``copies``."""
    spark = records.sparkSession
    spill_dir = new_scratch_path(spark, "spill")
    n_tasks = task_count(spark, input_bytes(records) or 0, _INPUT_BYTES_PER_TASK)

    def merge_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in merge_without_spilling(batches, table_bytes):
            partition_keys = content_hashes(
                _normalize_texts(merged["text"]), seed=0
            ).view(np.int64)
            yield from merged.append_column(
                "route", pa.array(partition_keys)
            ).to_batches()
        release_freed_memory()

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in grace_merge(batches, spill_dir, table_bytes):
            yield merged.append_column("digest", _hash_texts(merged["text"]))
        release_freed_memory()

    counted = records.withColumn("copies", F.lit(1).cast("long"))
    keyed = counted.mapInArrow(
        merge_map_side, StructType([*counted.schema]).add("route", "long")
    )
    buckets = keyed.repartition(max(n_tasks, shuffle_tasks(spark)), "route").drop(
        "route"
    )
    return buckets.mapInArrow(
        merge_bucket, StructType([*counted.schema]).add("digest", "binary")
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    slices = (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["text"], size // 8)
    )
    return coalesce_batches(slices, rows=size, size=size // 2)


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    return to_contiguous_array(pc.ascii_lower(texts).fill_null(""))


def _hash_texts(texts: pa.Array) -> pa.Array:
    return sha256_digests(Ragged.from_binary(_normalize_texts(texts)))
