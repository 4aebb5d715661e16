"""Variable-length n-grams, based on Li, Wang and Yang, "VGRAM" (2007).

The dictionary is a trie of gram frequencies, pruned below every rare gram. Starting at each
position in a word, a gram is extended along the trie until it is rare or reaches the maximum
length. Common character sequences therefore produce long grams, and uncommon ones short grams.
Words are padded at both ends, and any gram that contains another is dropped.

Whether a gram is generated depends only on its own characters. An edit therefore affects only the
grams that span it, and the original and edited words share all other grams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.kernels.arrays import coalesce_batches
from soundshelf.llm.texts import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    sizes_to_offsets,
    slices_by_size,
)

SHORTEST, LONGEST = 2, 5
RARE_THRESHOLD = 128
# The dictionary is collected to the driver and broadcast, at eight bytes per gram.
MAX_GRAMS = 2**20
# Padding sentinels, outside the Unicode code point range.
_BEFORE, _AFTER = 0x110000, 0x110001
_CHUNK_WORDS = 2**16


class Grams(NamedTuple):
    """The grams of a batch of words, ordered by word and position.

    ``start`` and ``end`` are zero-based code point offsets that may extend into the word's padding.
    """

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rare: np.ndarray

    def most_affected(self, lengths: np.ndarray) -> np.ndarray:
        """Return, for each word, the maximum number of grams that a single edit can invalidate.

        This is the largest number of grams that span any one character.
        """
        offsets = sizes_to_offsets(lengths + 1)
        starts, ends = (
            offsets[self.owner] + pos.clip(0, lengths[self.owner]) for pos in self[1:3]
        )
        deltas = np.subtract(
            *(np.bincount(pos, minlength=offsets[-1]) for pos in (starts, ends))
        )
        return np.maximum.reduceat(deltas.cumsum(), offsets[:-1])


class GramDictionary(NamedTuple):
    """The sorted hashes of the ``frequent`` grams, which are the inner nodes of the pruned trie."""

    frequent: np.ndarray
    shortest: int = SHORTEST
    longest: int = LONGEST

    @classmethod
    def fit(
        cls,
        words: DataFrame,
        rare: int = RARE_THRESHOLD,
        shortest: int = SHORTEST,
        longest: int = LONGEST,
        max_grams: int = MAX_GRAMS,
    ) -> "GramDictionary":
        """Count the grams of every distinct ``word``, and keep those with a count above ``rare``.

        Only the ``max_grams`` most frequent grams are kept. Reaching this limit lengthens posting
        lists but does not reduce recall.
        """
        if not 1 <= shortest <= longest:
            raise ValueError("gram lengths must satisfy 1 <= shortest <= longest")

        def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_words(batches):
                _, _, hashes_by_length = _gram_hashes(
                    to_code_points(chunk["word"]), longest
                )
                grams, counts = np.unique(
                    hashes_by_length[shortest - 1 :], return_counts=True
                )
                yield pa.record_batch({"gram": grams.view(np.int64), "n": counts})

        counts_df = words.select("word").mapInArrow(count_grams, "gram long, n long")
        frequent_df = (
            counts_df.groupBy("gram")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") > rare)
        )
        top_k = (
            frequent_df.orderBy(F.desc("n"), "gram")
            .limit(max_grams)
            .select("gram")
            .toArrow()
        )
        return cls(np.sort(top_k["gram"].to_numpy().view(np.uint64)), shortest, longest)

    def decompose(self, words: Ragged) -> Grams:
        """Split words, given as code points, into grams. Every word must be non-empty."""
        word_idx, starts, hashes_by_length = _gram_hashes(words, self.longest)
        lengths = np.empty(len(starts), np.int64)
        active = np.arange(len(starts))
        for length in range(self.shortest, self.longest + 1):
            lengths[active] = length
            active = active[self._is_frequent(hashes_by_length[length - 1, active])]
        is_rare = np.ones(len(starts), bool)
        is_rare[active] = False
        ends = starts + lengths
        global_ends = word_idx * (ends.max() + self.longest) + ends
        suffix_min_ends = np.minimum.accumulate(global_ends[:0:-1])[::-1]
        minimal = np.flatnonzero(np.append(global_ends[:-1] < suffix_min_ends, True))
        hashes = hashes_by_length[lengths[minimal] - 1, minimal]
        return Grams(
            word_idx[minimal], starts[minimal], ends[minimal], hashes, is_rare[minimal]
        )

    def _is_frequent(self, grams: np.ndarray) -> np.ndarray:
        if len(self.frequent) == 0:
            return np.zeros(len(grams), bool)
        return (
            self.frequent.take(np.searchsorted(self.frequent, grams), mode="clip")
            == grams
        )


def rebatch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a partition into tables with about 1 MB of ``word`` data each."""
    for chunk in coalesce_batches(batches, _CHUNK_WORDS, 2**22):
        yield from (chunk[row_slice] for row_slice in slices_by_size(chunk["word"]))


def to_code_points(words: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert each word to a list of Unicode code points."""
    joined = Ragged.from_binary(words).values.tobytes().decode()
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    return Ragged(np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets)


def _gram_hashes(
    words: Ragged, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and offset of every gram start, and one row of hashes per length."""
    pad = longest - 1
    padded_sizes = words.sizes + 2 * pad
    word_idx = np.repeat(np.arange(len(padded_sizes)), padded_sizes)
    starts = np.arange(len(word_idx)) - sizes_to_offsets(padded_sizes)[word_idx] - pad
    is_gram_start = starts < words.sizes[word_idx]
    symbols = np.where(is_gram_start, _BEFORE, _AFTER).astype(np.uint64)
    symbols[is_gram_start & (starts >= 0)] = words.values
    positions = np.flatnonzero(is_gram_start)
    hashes = [np.zeros(len(positions), np.uint64)]
    for step in range(longest):
        hashes.append(
            mix64(hashes[-1] + (symbols[positions + step] + 1) * GOLDEN_GAMMA)
        )
    return word_idx[positions], starts[positions], np.array(hashes[1:])
