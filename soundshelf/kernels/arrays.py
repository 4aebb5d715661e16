"""Conversions between Arrow columns and NumPy matrices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert a vector column to a matrix, truncating or zero-padding rows to ``dim`` if given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    if dim is None:
        dim = int(lengths.max(initial=0))
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    col_indices = np.arange(dim)
    mask = col_indices < lengths[:, None]
    matrix = np.zeros((len(lengths), dim))
    matrix[mask] = values[((np.cumsum(lengths) - lengths)[:, None] + col_indices)[mask]]
    return matrix


def to_list_array(
    parent_indices: np.ndarray, items: pa.Array, n_lists: int
) -> pa.ListArray:
    """Group ``items`` into lists by ``parent_indices``, which must be sorted in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def chunk_indices_by_value(
    values: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the groups from :func:`group_indices_by_value` in chunks of at most ``max_size``."""
    for value, indices in group_indices_by_value(values).items():
        for chunk in np.array_split(indices, -(-len(indices) // max_size)):
            yield value, chunk


def sort_and_deduplicate(
    rows: pa.Table | pa.RecordBatch, key: str
) -> pa.Table | pa.RecordBatch:
    """Return one row per ``key`` value, in ascending order. Strings sort by code point."""
    ranks = pc.rank(rows[key], tiebreaker="dense")
    return rows.take(np.unique(ranks, return_index=True)[1])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int, size: float = np.inf
) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables, flushing at ``rows`` rows or ``size`` bytes."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= rows
            or sum(buffered.nbytes for buffered in buffer) >= size
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def make_squared_distance_fn(targets: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that computes squared distances to ``targets`` with one matrix product.

    Rounding error is a few ULPs of the rows' squared norms, so mean-centre the rows first.
    """
    factor = np.vstack([-2 * targets.T, np.ones(len(targets)), squared_norms(targets)])
    return (
        lambda rows: np.column_stack([rows, squared_norms(rows), np.ones(len(rows))])
        @ factor
    )
