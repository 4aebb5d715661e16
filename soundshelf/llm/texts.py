"""Vectorised word splitting, hashing and shingling of texts, run on UTF-8 bytes inside tasks.

Words are delimited by ASCII whitespace, with A-Z lower-cased. Null text is treated as empty.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array with one list per text: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> "Ragged":
        """View a string or binary column as lists of ``dtype``."""
        column = to_contiguous_array(column.cast(pa.large_binary()))
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]], dtype) -> "Ragged":
        """Build a ragged array by concatenating Python lists."""
        offsets = sizes_to_offsets(np.fromiter(map(len, lists), np.int64))
        return cls(np.fromiter(chain.from_iterable(lists), dtype, offsets[-1]), offsets)

    def to_binary(self) -> pa.Array:
        """Serialise each list as one binary value."""
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).cast(pa.binary())


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row as one binary value."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_lists(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. size - 1`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slices_by_size(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES, most_rows: int = 2**16
) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes to bound memory. Texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return slices_by_weight(np.maximum(lengths, size // most_rows), size)


def slices_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose weights each sum to about ``target_weight``."""
    starts = np.flatnonzero(run_starts(sizes_to_offsets(weights)[:-1] // target_weight))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sha256_digests(lists: Ragged) -> pa.Array:
    """Compute the SHA-256 digest of each list's bytes."""
    spans = pairwise(lists.offsets.tolist())
    return pa.array(
        [sha256(lists.values[start:end]).digest() for start, end in spans], pa.binary()
    )


def is_space(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Compute a 64-bit hash of every full word in each text, preserving order."""
    text_bytes, offsets = Ragged.from_binary(pc.ascii_lower(texts))
    in_word = ~is_space(text_bytes)
    continues_word = np.zeros(len(text_bytes) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # Read words in 8-byte blocks, using an overlapping view with a uint64 at every byte offset.
    padded = np.concatenate([text_bytes, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(text_bytes) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    if len(long_idx := np.flatnonzero(lengths > 8)):
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        byte_pos = 8 * (positions_within_lists(n_tail_blocks) + 1)
        tails = (
            blocks[starts[word_idx] + byte_pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_pos, 8)]
        )
        tails = mix64(mix64(tails) + byte_pos.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(tails, sizes_to_offsets(n_tail_blocks)[:-1])
    return Ragged(mix64(hashes), np.searchsorted(starts, offsets))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash every shingle of ``width`` words. Shorter texts have one shingle, empty texts none."""
    sizes = words.sizes
    remaining = np.repeat(words.offsets[1:], sizes) - np.arange(len(words.values))
    hashes = words.values.copy()
    for step in range(1, width):
        extended = hashes[:-step] * GOLDEN_GAMMA + words.values[step:]
        np.copyto(hashes[:-step], extended, where=remaining[:-step] > step)
    is_shingle = remaining >= width
    is_shingle[words.offsets[:-1][sizes > 0]] = True
    return Ragged(
        mix64(hashes[is_shingle]),
        sizes_to_offsets(np.maximum(sizes - width + 1, sizes > 0)),
    )


def distinct_values(lists: Ragged) -> Ragged:
    """Sort and deduplicate each list."""
    values = lists.values.copy()
    for start, end in pairwise(lists.offsets.tolist()):
        values[start:end].sort()
    is_first = run_starts(values)
    is_first[lists.offsets[:-1][lists.sizes > 0]] = True
    distinct_idx = np.flatnonzero(is_first)
    return Ragged(values[distinct_idx], np.searchsorted(distinct_idx, lists.offsets))


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    return distinct_values(shingle_hashes(word_hashes(texts), width))
