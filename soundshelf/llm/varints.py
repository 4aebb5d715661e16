"""Vectorized varint and delta encoding of integer lists as compact binary values.

The cost scales with the total number of integers, not with the number of lists.
"""

import numpy as np
import pyarrow as pa

from soundshelf.llm.texts import Ragged, sizes_to_offsets

_CONTINUATION_BIT = 0x80
_LENGTH_THRESHOLDS = _CONTINUATION_BIT ** np.arange(1, 9, dtype=np.int64)
# The low bytes of a hash stay random even in a long sorted list, so they are stored uncompressed.
_LOW_BYTES = 5


def to_varints(lists: Ragged) -> pa.Array:
    """Encode each list of integers in ``[0, 2 ** 63 - 1]`` as unsigned LEB128 varints."""
    values = lists.values.astype(np.int64)
    starts = sizes_to_offsets(
        np.searchsorted(_LENGTH_THRESHOLDS, values, side="right") + 1
    )
    buffer = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        buffer[positions] = values
        pending = np.flatnonzero(values >= _CONTINUATION_BIT)
        buffer[positions[pending]] |= _CONTINUATION_BIT
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return Ragged(buffer, starts[lists.offsets]).to_binary()


def from_varints(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Decode the lists encoded by :func:`to_varints`."""
    buffer, offsets = Ragged.from_binary(column)
    ends = np.flatnonzero(buffer < _CONTINUATION_BIT)
    values = buffer[ends].astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    pending = np.flatnonzero(lengths > 1)
    for i in range(1, lengths.max(initial=0)):
        pending = pending[lengths[pending] > i]
        values[pending] = (
            values[pending] << 7 | buffer[ends[pending] - i] - _CONTINUATION_BIT
        )
    return Ragged(values, np.searchsorted(ends, offsets))


def delta_encode(hashes: Ragged) -> tuple[pa.Array, pa.Array]:
    """Encode ascending lists of 64-bit hashes as high-byte varint deltas and raw low bytes."""
    highs = (hashes.values >> 8 * _LOW_BYTES).view(np.int64)
    deltas = np.diff(highs, prepend=0)
    list_starts = hashes.offsets[:-1][hashes.sizes > 0]
    deltas[list_starts] = highs[list_starts]
    lows = Ragged(_low_bytes(hashes.values).ravel(), hashes.offsets * _LOW_BYTES)
    return to_varints(Ragged(deltas, hashes.offsets)), lows.to_binary()


def delta_decode(
    deltas: pa.Array | pa.ChunkedArray, lows: pa.Array | pa.ChunkedArray
) -> Ragged:
    """Decode the lists encoded by :func:`delta_encode`."""
    delta_lists = from_varints(deltas)
    prefix_sums = sizes_to_offsets(delta_lists.values)
    highs = prefix_sums[1:] - np.repeat(
        prefix_sums[delta_lists.offsets[:-1]], delta_lists.sizes
    )
    hashes = highs.view(np.uint64) << 8 * _LOW_BYTES
    _low_bytes(hashes)[:] = Ragged.from_binary(lows).values.reshape(-1, _LOW_BYTES)
    return Ragged(hashes, delta_lists.offsets)


def _low_bytes(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES]
