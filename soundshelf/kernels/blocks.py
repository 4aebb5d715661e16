"""Serialization of rows into compressed columnar blocks, which roughly halves shuffle size."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CODES = 2**15


class Codebook(NamedTuple):
    """Lossless dictionary encoding that maps frequent coordinate bit patterns to two-byte codes.

    A single block is too small for the compression codec to detect these repeated values.
    """

    common: np.ndarray

    @classmethod
    def fit(cls, vectors: pa.ChunkedArray) -> "Codebook":
        """Build a codebook from the most frequent values. Other values are stored unencoded."""
        values, counts = np.unique(_bits(vectors), return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:_MAX_CODES]
        return cls(values[top_indices[counts[top_indices] > 1]])

    def encode(self, rows: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
        """Replace ``vector`` with a struct of its ``codes`` and its unencoded values (``rest``)."""
        values = _bits(rows["vector"])
        escape_code = len(self.common)
        codes = (
            pc.index_in(values, pa.array(self.common)).fill_null(escape_code).to_numpy()
        )
        unencoded = np.flatnonzero(codes == escape_code)
        offsets = np.append(0, pc.list_value_length(rows["vector"]).to_numpy().cumsum())
        fields = [
            pa.ListArray.from_arrays(offsets, codes.astype(np.uint16)),
            pa.ListArray.from_arrays(
                np.searchsorted(unencoded, offsets), values[unencoded]
            ),
        ]
        return _with_vector(rows, pa.StructArray.from_arrays(fields, ["codes", "rest"]))

    def decode(self, rows: pa.Table) -> pa.Table:
        """Restore the ``vector`` column from the output of :meth:`encode`."""
        codes, unencoded = rows["vector"].combine_chunks().flatten()
        offsets = np.append(0, pc.list_value_length(codes).to_numpy().cumsum())
        codes = codes.flatten().to_numpy()
        values = np.append(self.common, 0)[codes]
        values[codes == len(self.common)] = unencoded.flatten().to_numpy()
        return _with_vector(
            rows, pa.ListArray.from_arrays(offsets, values.view(np.float64))
        )


def serialize_block(rows: pa.Table) -> bytes:
    """Serialize rows to a zstd-compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def from_block(block: pa.BinaryScalar) -> pa.Table:
    """Deserialize a block written by :func:`serialize_block`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block.as_py(), options=options).read_all()


def _bits(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).view(np.int64)


def _with_vector(
    rows: pa.Table | pa.RecordBatch, vector: pa.Array
) -> pa.Table | pa.RecordBatch:
    return rows.set_column(rows.schema.get_field_index("vector"), "vector", vector)
