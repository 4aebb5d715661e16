"""Test byte-level word hashing and shingling against plain string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from soundshelf.llm.texts import shingle_sets, slices_by_size, word_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, shingles, words

TEXTS = st.lists(st.none() | st.text("aAbé\x00 \n\u00a0", max_size=40), max_size=8)


def ragged_to_lists(ragged) -> list[list[int]]:
    return [part.tolist() for part in np.split(ragged.values, ragged.offsets)[1:-1]]


def assert_hashed_one_to_one(texts):
    hashed = ragged_to_lists(
        word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    )
    assert [len(hashes) for hashes in hashed] == [len(words(text)) for text in texts]
    pairs = {
        pair for text, hashes in zip(texts, hashed) for pair in zip(words(text), hashes)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    assert_hashed_one_to_one(texts)


def test_long_words_are_hashed_without_truncation():
    long_words = ["x" * n + "y" + "x" * (40 - n) for n in range(41)] + [
        "a" * 8 + "b" * 8 + "c" * 8
    ]
    assert_hashed_one_to_one(
        [*EDGE_CASE_TEXTS, *long_words, "a" * 8 + "c" * 8 + "b" * 8]
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed = [
        set(hashes)
        for hashes in ragged_to_lists(shingle_sets(pa.array(texts, pa.string()), width))
    ]
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slices_cover_all_rows_and_respect_limits():
    texts = pa.array(["x" * 500, None, *["abc"] * 100, *[""] * 100])
    batches = [
        range(len(texts))[batch]
        for batch in slices_by_size(texts, size=60, most_rows=30)
    ]
    assert [row for batch in batches for row in batch] == list(range(len(texts)))
    assert len(batches[0]) == 1 and max(map(len, batches)) == 30
