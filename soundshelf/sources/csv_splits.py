"""Read a large CSV file in parallel, even when quoted fields span multiple lines.

Spark can split a file at any line ending, but a task cannot tell whether its split starts inside a
quoted field. This is irrelevant if every line is a complete record. Otherwise, a first pass
computes each split's quote count parity, which determines the initial quote state of later splits.
A second pass assembles each split's lines into records. Only the carry-over, the few lines that
complete the previous split's last record, is passed between tasks. The data is not shuffled.

Quote counting is only correct if quoting follows RFC 4180. The first pass validates this, and
non-compliant files fall back to a sequential parser.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundshelf.runtime import materialize

# Limits on the bytes carried across split boundaries: per record and in total.
MAX_CARRY_BYTES = 2**18
MAX_TOTAL_CARRY_BYTES = 64 * 2**20
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
)
_QUOTE, _CR, _LF = b'"\r\n'
_VALID_QUOTE_NEIGHBOURS = np.isin(np.arange(256), list(b'",\r\n'))
_SPLIT_PROFILE_SCHEMA = (
    "file long, start long, odd int, regular array<boolean>, carry binary"
)


def file_key() -> Column:
    """Return a hash of the path of each row's source file."""
    return F.xxhash64("_metadata.file_path")


def has_single_line_records(lines: DataFrame) -> bool:
    """Return whether every line is a complete record, stopping at the first that is not."""
    return lines.filter(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN)).isEmpty()


def assemble_records(lines: DataFrame, drop_cr: bool) -> tuple[DataFrame, list[int]]:
    """Assemble LF-delimited lines into CSV records, excluding each file's header.

    Args:
        drop_cr: Whether to treat a CR before a record's final LF as part of the line ending.

    Returns:
        A DataFrame of ``record`` strings, and the :func:`file_key` of every skipped file.
    """
    spark = lines.sparkSession
    line = F.concat(F.col("value").cast("binary"), F.lit(b"\n"))
    keyed_lines = lines.select(file_key(), "_metadata.file_block_start", line)
    keyed_lines = _with_fixed_splits(keyed_lines.toDF("file", "start", "line"))
    file_window = Window.partitionBy("file")
    splits = keyed_lines.mapInArrow(_profile_splits, _SPLIT_PROFILE_SCHEMA).withColumns(
        {
            "inside": (F.sum("odd").over(file_window.orderBy("start")) - F.col("odd"))
            % 2
            == 1,
            "previous": F.lag("start").over(file_window.orderBy("start")),
        }
    )
    is_valid = F.expr("if(inside, regular[1] AND carry IS NOT NULL, regular[0])")
    usable = F.bool_and(is_valid).over(file_window) & (
        F.sum("odd").over(file_window) % 2 == 0
    )
    carry = F.when(F.col("inside") & F.col("usable"), F.col("carry"))
    splits = materialize(splits.withColumn("usable", usable).withColumn("carry", carry))

    skipped_files, total_carry_bytes = [], 0
    file_stats = splits.groupBy("file", "usable").agg(F.sum(F.length("carry")))
    for file, is_usable, carry_bytes in file_stats.collect():
        if (
            is_usable
            and total_carry_bytes + (carry_bytes or 0) <= MAX_TOTAL_CARRY_BYTES
        ):
            total_carry_bytes += carry_bytes or 0
        else:
            skipped_files.append(file)
    is_included = ~F.col("file").isin(skipped_files)
    carry_rows = splits.filter(is_included).dropna(subset=["carry"]).collect()
    skip_bytes_by_split = {(row.file, row.start): len(row.carry) for row in carry_rows}
    suffix_by_split = {(row.file, row.previous): bytes(row.carry) for row in carry_rows}
    carry_broadcast = spark.sparkContext.broadcast(
        (skip_bytes_by_split, suffix_by_split)
    )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offsets, suffixes = carry_broadcast.value
        for split, chunks in _iter_splits(batches):
            aligned = chain(
                _skip_bytes(chunks, offsets.get(split, 0)), [suffixes.get(split, b"")]
            )
            has_header = split[1] == 0
            for records in filter(len, _iter_records(aligned, drop_cr)):
                yield pa.record_batch([records[int(has_header) :]], ["record"])
                has_header = False

    records = keyed_lines.filter(is_included).mapInArrow(
        assemble_partition, "record binary"
    )
    return records.select(F.col("record").cast("string")), skipped_files


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits by planning the scan once, as Spark may resize them on each action."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _iter_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield each split's ``(file, start)`` key and its bytes in chunks of complete lines."""

    def iter_chunks() -> Iterator[tuple[tuple, bytes]]:
        for batch in batches:
            keys = np.column_stack([batch["file"], batch["start"]])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
                lines = pa.ListArray.from_arrays(
                    [start, end], batch["line"].cast(pa.binary())
                )
                yield tuple(keys[start].tolist()), pc.binary_join(lines, b"")[0].as_py()

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _profile_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each split's quote parity, validity and carry-over.

    ``regular`` holds whether the split is well-formed if it starts outside quotes (index 0) or
    inside them (index 1). For the latter case, ``carry`` holds the bytes through the first record
    terminator, or null if there is none within ``MAX_CARRY_BYTES``.
    """
    for split, chunks in _iter_splits(batches):
        quote_count = 0
        is_valid = [True, True]
        prefix = b""
        carry = None
        for chunk in chunks:
            data = np.frombuffer(chunk, np.uint8)
            quotes, crs, lfs = (
                np.flatnonzero(data == code) for code in (_QUOTE, _CR, _LF)
            )
            quotes_before_bare_cr = np.searchsorted(quotes, crs[data[crs + 1] != _LF])
            for state in (0, 1):
                in_quotes = (quote_count + state) % 2
                adjacent = np.concatenate(
                    [quotes[in_quotes::2] - 1, quotes[1 - in_quotes :: 2] + 1]
                )
                cr_quoted = (quotes_before_bare_cr + in_quotes) % 2
                is_valid[state] &= bool(
                    _VALID_QUOTE_NEIGHBOURS[data[adjacent]].all() and cr_quoted.all()
                )
            if carry is None and len(prefix) < MAX_CARRY_BYTES:
                record_ends = lfs[
                    (np.searchsorted(quotes, lfs) + quote_count) % 2 == 1
                ] + len(prefix)
                prefix += chunk[:MAX_CARRY_BYTES]
                if len(record_ends) and record_ends[0] < MAX_CARRY_BYTES:
                    carry = prefix[: record_ends[0] + 1]
            quote_count += len(quotes)
        columns = [[split[0]], [split[1]], np.int32([quote_count % 2]), [is_valid]]
        names = ["file", "start", "odd", "regular", "carry"]
        yield pa.record_batch([*columns, pa.array([carry], pa.binary())], names)


def _skip_bytes(chunks: Iterable[bytes], n_bytes: int) -> Iterator[bytes]:
    for chunk in chunks:
        yield chunk[n_bytes:]
        n_bytes = max(0, n_bytes - len(chunk))


def _iter_records(chunks: Iterable[bytes], drop_cr: bool) -> Iterator[pa.Array]:
    """Yield arrays of non-empty records without their line endings.

    The input must start at a record boundary.
    """
    pending = b""
    for chunk in chunks:
        pending += chunk
        data = np.frombuffer(pending, np.uint8)
        ends = np.flatnonzero(data == _LF)
        ends = ends[np.searchsorted(np.flatnonzero(data == _QUOTE), ends) % 2 == 0]
        starts = np.append(0, ends + 1)
        ends -= drop_cr & (data[ends - 1] == _CR)
        # Build a zero-copy array whose elements alternate between records and line endings.
        offsets = np.append(np.column_stack([starts[:-1], ends]), starts[-1]).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(pending)]
        interleaved = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        yield interleaved.take(2 * np.flatnonzero(ends > starts[:-1]))
        pending = pending[starts[-1] :]
