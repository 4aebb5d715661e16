"""Feature extraction for the quality classifier's two views: text and metadata.

The metadata view includes layout features such as line and word lengths. These are derived only
from whitespace positions, which the text view does not count.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from soundshelf.kernels.arrays import to_matrix
from soundshelf.llm.texts import (
    Ragged,
    distinct_values,
    is_space,
    run_starts,
    shingle_hashes,
    slices_by_size,
    word_hashes,
)

WORD_BUCKETS = 128
METADATA_BUCKETS = 128
# Pseudo-column name that adds layout features to the metadata view.
LAYOUT = "<layout>"

# Character classes whose frequencies are features, followed by whitespace, which is excluded.
# All other bytes form one additional class.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "|/\\_=<>[]{}",
    "#$%&*+@^`~",
    string.whitespace,
)
_BYTE_TO_KIND = np.array(
    [
        sum(n for n, kind in enumerate(_CHARACTER_KINDS, 1) if chr(c) in kind)
        for c in range(256)
    ]
)
_REPEAT_WIDTHS = (1, 2, 5)
TEXT_WIDTH = len(_CHARACTER_KINDS) + len(_REPEAT_WIDTHS) + WORD_BUCKETS
_WORD_LENGTHS = 12
LAYOUT_WIDTH = _WORD_LENGTHS + 3
METADATA_WIDTH = METADATA_BUCKETS + LAYOUT_WIDTH
# Smoothing terms added to denominators to avoid extreme ratios for very short texts.
_PRIOR_BYTES, _PRIOR_WORDS = 16, 3
_STYLE_SCALE = 4.0
_TEXTS_PER_BATCH = 2048


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``TEXT_WIDTH`` style and vocabulary features from each full text.

    The features are character class frequencies, duplicate word and n-gram ratios, and hashed term
    frequencies.
    """
    features = np.zeros((len(texts), TEXT_WIDTH), np.float16)
    for chunk in slices_by_size(texts, most_rows=_TEXTS_PER_BATCH):
        content, words = Ragged.from_binary(texts[chunk]), word_hashes(texts[chunk])
        class_counts = _histograms(
            content, _BYTE_TO_KIND.take(content.values), len(_CHARACTER_KINDS) + 1
        )
        bucket_counts = _histograms(
            words, (words.values % WORD_BUCKETS).view(np.int64), WORD_BUCKETS
        )
        shingles = (shingle_hashes(words, width) for width in _REPEAT_WIDTHS)
        duplicate_counts = np.column_stack(
            [s.sizes - distinct_values(s).sizes for s in shingles]
        )
        n_bytes = class_counts[:, :-1].sum(axis=1, keepdims=True) + _PRIOR_BYTES
        n_words = words.sizes[:, None] + _PRIOR_WORDS
        features[chunk] = np.hstack(
            [
                _STYLE_SCALE * np.sqrt(class_counts[:, :-1] / n_bytes),
                _STYLE_SCALE * duplicate_counts / n_words,
                np.sqrt(bucket_counts / n_words),
            ]
        )
    return features


def layout_features(texts: pa.Array) -> np.ndarray:
    """Compute ``LAYOUT_WIDTH`` features from the whitespace positions in each full text.

    The features are the distribution of word lengths in bytes, the fraction of words with the same
    length as the previous word, and the log of the mean word and line lengths.
    """
    features = np.zeros((len(texts), LAYOUT_WIDTH), np.float16)
    for chunk in slices_by_size(texts, most_rows=_TEXTS_PER_BATCH):
        # Append a newline to each text so that every word is terminated by whitespace.
        terminated = pc.binary_join_element_wise(
            texts[chunk].cast(pa.string()), "", "\n"
        )
        codes, offsets = content = Ragged.from_binary(terminated)
        space_indices = np.flatnonzero(is_space(codes))
        runs = Ragged(
            np.diff(space_indices, prepend=-1) - 1,
            np.searchsorted(space_indices, offsets),
        )
        length_counts = _histograms(
            runs, runs.values.clip(max=_WORD_LENGTHS), _WORD_LENGTHS + 1
        )[:, 1:]
        n_lines = _histograms(runs, codes[space_indices] == ord("\n"), 2)[:, 1:].clip(
            min=1
        )
        n_words = length_counts.sum(axis=1, keepdims=True) + _PRIOR_WORDS
        n_bytes = content.sizes[:, None] + _PRIOR_BYTES
        is_same_length = (
            (runs.values > 0) & ~run_starts(runs.values) & ~run_starts(runs.owners)
        )
        n_same_length = _histograms(runs, is_same_length, 2)[:, 1:]
        features[chunk] = np.column_stack(
            [
                _STYLE_SCALE * np.sqrt(length_counts / n_words),
                _STYLE_SCALE**2 * n_same_length / n_words,
                np.log(n_bytes / n_words),
                np.log10(n_bytes / n_lines),
            ]
        )
    return features


def metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket. Numbers are log2-binned; null is its own category."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.floor(F.log2(F.abs(F.col(name).cast("double")) + 1))
        return F.col(name)

    hashes = (
        F.hash(F.lit(name), to_category(name)) for name in columns if name != LAYOUT
    )
    return F.array(*(F.pmod(h, F.lit(METADATA_BUCKETS)) for h in hashes)).cast(
        "array<int>"
    )


def metadata_features(
    buckets: pa.Array | pa.ChunkedArray, layout: np.ndarray
) -> np.ndarray:
    """Multi-hot encode the :func:`metadata_buckets` and append the :func:`layout_features`."""
    features = np.zeros((len(buckets), METADATA_BUCKETS), np.float16)
    np.put_along_axis(features, to_matrix(buckets).astype(np.int64), 1, axis=1)
    return np.hstack([features, layout])


def _histograms(lists: Ragged, bins: np.ndarray, n_bins: int) -> np.ndarray:
    counts = np.bincount(
        lists.owners * n_bins + bins, minlength=len(lists.sizes) * n_bins
    )
    return counts.reshape(-1, n_bins)
