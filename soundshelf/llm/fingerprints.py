"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its probe sequence, following the
optimal densification of Shrivastava (2017). Only a few low-order bits of each bin are stored, and
similarity estimates are corrected for random collisions (Li and König, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from soundshelf.llm.texts import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    rows_to_binary,
    shingle_hashes,
    slices_by_size,
    word_hashes,
)

EMPTY_BIN = np.iinfo(np.uint64).max
_TEXTS_PER_BATCH = 512
_PROBES_PER_BATCH = 2**19


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits from shingles of ``shingle_words`` words.

    Texts are not truncated, and texts with the same words get the same fingerprint. A text shorter
    than a shingle is treated as one shingle. Null, empty and blank texts share a fingerprint that
    is dissimilar to all others. Rows are processed independently, so duplicates and other columns
    have no effect.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins * bits a multiple of 32"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a binary fingerprint per row of a text column. Empty input gives empty output."""

        @F.arrow_udf("binary")
        def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in slices_by_size(texts, most_rows=_TEXTS_PER_BATCH):
                    shingles = shingle_hashes(
                        word_hashes(texts[rows]), self.shingle_words
                    )
                    yield pack_low_bits(
                        densify(bin_minima(shingles, self.bins)), self.bits
                    )

        return fingerprint(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity from two fingerprints; return null if either is null."""
        # Evaluate both inputs first, since the fingerprint UDF cannot run inside a SQL lambda.
        wrapped_pair = F.array(F.array(left, right))
        return F.transform(wrapped_pair, lambda pair: self._estimate(pair[0], pair[1]))[
            0
        ]

    def _estimate(self, left: Column, right: Column) -> Column:
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))

        def add_differing_bins(total: Column, start: Column) -> Column:
            left_word, right_word = (
                F.conv(F.hex(F.substring(side, start, 4)), 16, 10).cast("long")
                for side in (left, right)
            )
            diff_bits = F.transform(
                F.array(left_word.bitwiseXOR(right_word)), or_reduce_bins
            )[0]
            return total + F.bit_count(diff_bits.bitwiseAND(low_bit_mask))

        def or_reduce_bins(word: Column) -> Column:
            shifted = (F.shiftright(word, shift) for shift in range(self.bits))
            return reduce(lambda acc, x: acc.bitwiseOR(x), shifted)

        word_starts = F.lit(list(range(1, self.bins * self.bits // 8, 4)))
        match_rate = (
            1 - F.aggregate(word_starts, F.lit(0), add_differing_bins) / self.bins
        )
        collision_prob = 2.0**-self.bits
        corrected = F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )
        return F.when(F.isnotnull(left) & F.isnotnull(right), corrected)


def bin_minima(shingles: Ragged, n_bins: int) -> np.ndarray:
    """Return the minimum hash for each text and bin, or ``EMPTY_BIN`` if the bin is empty."""
    minima = np.full((len(shingles.sizes), n_bins), EMPTY_BIN, np.uint64)
    flat_indices = shingles.owners * n_bins + _assign_bins(shingles.values, n_bins)
    np.minimum.at(minima.ravel(), flat_indices, shingles.values)
    return minima


def donor_bins(empty_bins: np.ndarray, attempts: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the bin to probe for each empty bin and attempt. All texts use the same sequence."""
    probes = (empty_bins[:, None] << 32) + attempts + 1
    return _assign_bins(mix64(probes.astype(np.uint64) * GOLDEN_GAMMA), n_bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill the empty bins of every text that has at least one non-empty bin."""
    non_empty = minima != EMPTY_BIN
    densified = minima.copy()
    n_bins = minima.shape[1]
    n_attempts = 0
    rows, bins = np.nonzero(~non_empty & non_empty.any(axis=1, keepdims=True))
    while len(rows):
        n_probes = max(1, min(n_attempts, _PROBES_PER_BATCH // len(rows)))
        donors = donor_bins(
            np.arange(n_bins), n_attempts + np.arange(n_probes), n_bins
        )[bins]
        hits = non_empty[rows[:, None], donors]
        found = hits.any(axis=1)
        first_donors = donors[found, hits[found].argmax(axis=1)]
        densified[rows[found], bins[found]] = minima[rows[found], first_donors]
        rows = rows[~found]
        bins = bins[~found]
        n_attempts = n_attempts + n_probes
    return densified


def pack_low_bits(minima: np.ndarray, bits: int) -> pa.Array:
    """Truncate each text's bins to ``bits`` low-order bits and pack them into bytes.

    Each value is first rehashed with its bin index. Otherwise, bins densified from the same value
    would have perfectly correlated collisions.
    """
    bin_indices = np.arange(minima.shape[1], dtype=np.uint64)
    low_bits = mix64(minima + bin_indices * GOLDEN_GAMMA).astype(np.uint8) & (
        2**bits - 1
    )
    shifted = low_bits.reshape(len(low_bits), -1, 8 // bits) << np.arange(
        0, 8, bits, dtype=np.uint8
    )
    return rows_to_binary(shifted.sum(axis=2, dtype=np.uint8))


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
