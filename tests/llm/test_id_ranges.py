"""Tests for pairing each document with the next across ID ranges and scoring their similarity."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from soundshelf.llm.fingerprints import Fingerprinter
from soundshelf.llm.id_ranges import cyclic_lead, partition_with_overlap
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, jaccard, make_edge_case_rows, shingles

_WORDS = [f"w{n}" for n in range(2000)]
_SLIDING_WINDOW_ROWS = [(9000 + n, " ".join(_WORDS[n * n :][:150])) for n in range(40)]
_DUPLICATE_ID_ROWS = [
    (9999, "top"),
    (9999, "top"),
    (9999, "other"),
    (None, "no id"),
    (None, None),
]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(5, "alone")],
        _DUPLICATE_ID_ROWS[3:],
        make_edge_case_rows(500) + _SLIDING_WINDOW_ROWS + _DUPLICATE_ID_ROWS,
    ],
    ids=["empty", "one", "no ids", "odd"],
)
def test_pairs_match_global_sort_and_similarity_approximates_jaccard(spark, rows):
    docs = documents(spark, rows)
    fingerprinter = Fingerprinter()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sorted_rows = collect_rows(texts.orderBy(F.desc("doc_id"), F.xxhash64("text")))
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]

    pairs_df = (
        partition_with_overlap(docs)
        .withColumn("next", cyclic_lead("text"))
        .filter("borrowed = 0")
    )
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("text"), fingerprinter.fingerprint("next")
    )
    actual = collect_rows(pairs_df.select("doc_id", "text", "next", similarity))
    assert_same_rows([row[:3] for row in actual], expected)
    exact_jaccard = [
        jaccard(*(shingles(text, 5) or {()} for text in row[1:3])) for row in actual
    ]
    assert [row[3] for row in actual] == approx(exact_jaccard, abs=0.15)
