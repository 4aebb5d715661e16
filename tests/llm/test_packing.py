"""Test bin completion against exhaustive search, and packed sequences against source documents."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import repeat

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from soundshelf.llm.bin_completion import (
    best_fit_decreasing,
    minimize_bins,
    lower_bound,
    undominated_bins,
)
from soundshelf.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    compute_packing_gap,
)
from soundshelf.llm.queries import PACKING_TOKENIZER, packed_pieces
from soundshelf.runtime import create_small_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, tokenizer_file
from tests.tables import read_rows


def size_histogram(sizes, capacity: int = 100) -> np.ndarray:
    return np.bincount(np.array(sizes, int), minlength=capacity + 1)


def optimal_bin_count(sizes: list[int], capacity: int = 100) -> int:
    @cache
    def search(index: int, residuals: tuple) -> int:
        if index == len(sizes):
            return len(residuals)
        states = [
            (*residuals[:n], r - sizes[index], *residuals[n + 1 :])
            for n, r in enumerate(residuals)
        ]
        states.append((*residuals, capacity - sizes[index]))
        return min(
            search(index + 1, tuple(sorted(state)))
            for state in states
            if min(state) >= 0
        )

    return search(0, ())


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def sequence_lengths(packed, capacity: int) -> list[int]:
    end_offsets = defaultdict(int)
    placements = packed.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(collect_rows(placements)):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(18, 55) | st.integers(1, 100), max_size=11))
def test_small_problems_are_solved_exactly(sizes):
    bins = minimize_bins(size_histogram(sizes))
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(items) <= 100 for items in bins
    )
    assert (
        lower_bound(size_histogram(sizes))
        <= len(bins)
        == optimal_bin_count(sorted(sizes, reverse=True))
    )


def test_backtracking_finds_packings_that_best_fit_misses():
    rng, n_improved = random.Random(0), 0
    for _ in range(40):
        pairs = [(rng.randrange(26, 45), rng.randrange(26, 37)) for _ in range(8)]
        counts = size_histogram(
            [size for a, b in pairs for size in (a, b, 100 - a - b)]
        )
        assert len(minimize_bins(counts)) == 8
        n_improved += len(best_fit_decreasing(counts)) > 8
    assert n_improved > 30


def test_yields_only_undominated_completions():
    assert list(
        undominated_bins(size_histogram([60, 40, 30, 10]), 99, repeat(True))
    ) == [[60, 40]]
    counts = size_histogram([60, 35, 22, 17, 12, 4])
    assert list(undominated_bins(counts, 99, repeat(True))) == [
        [60, 35, 4],
        [60, 22, 17],
    ]
    assert list(undominated_bins(counts, 0, repeat(True))) == []


def test_lower_bound_accounts_for_unusable_capacity():
    assert lower_bound(size_histogram([60] * 10 + [45] * 4)) == 12


def test_packs_all_items_when_step_budget_is_exhausted():
    sizes = np.random.default_rng(0).integers(200, 520, 3000)
    counts = size_histogram(sizes, 1024)
    bins = minimize_bins(counts, spare_steps=10)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert max(map(sum, bins)) <= 1024 and len(bins) <= len(best_fit_decreasing(counts))


def test_step_budget_limits_search_over_dominated_completions():
    counts = size_histogram([600, *range(2, 200, 2)] * 3, 1025)
    steps = repeat(True, 500)
    assert 0 < len(list(undominated_bins(counts, 400, steps))) < 500 and not any(steps)


def test_unbounded_search_closes_packing_gap_left_by_bounded_search(spark):
    def generate_exact_fit_triples(rng: random.Random) -> list[int]:
        pairs = [(rng.randrange(260, 450), rng.randrange(260, 370)) for _ in range(14)]
        return [size for a, b in pairs for size in (a, b, 1024 - a - b)]

    problems = (generate_exact_fit_triples(random.Random(seed)) for seed in range(50))
    sizes = next(
        sizes
        for sizes in problems
        if len(minimize_bins(size_histogram(sizes, 1024), 0)) > 14
    )
    pieces = create_small_df(spark, zip([*sizes, 1024]), "length long")
    assert compute_packing_gap(pack_pieces(pieces, spare_steps=0)).n_sequences > 15
    assert (
        compute_packing_gap(
            pack_pieces(pieces, pool_pieces=10, spare_steps=None)
        ).n_sequences
        > 15
    )
    assert compute_packing_gap(
        pack_pieces(pieces, pool_pieces=None, spare_steps=None)
    ) == (15, 15)


def test_sequences_contain_all_pieces_of_edge_case_documents(spark):
    rows = make_edge_case_rows(200) + [(6000 + n, " a" * (126 + n)) for n in range(3)]
    rows += [rows[40], (None, "no id")]
    pieces = split_into_pieces(
        documents(spark, rows), tokenizer_file(PACKING_TOKENIZER), 2, 128
    )
    packed = pack_pieces(
        pieces.withColumn("offset", F.lit("old")), 128, pool_pieces=100
    ).cache()
    assert_same_rows(packed.drop("sequence_id", "offset"), expected_pieces(rows, 128))
    lengths = sequence_lengths(packed, 128)
    assert sum(lengths) > 0.98 * 128 * len(lengths)

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    pieces = split_into_pieces(
        documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 2
    )
    assert pack_pieces(pieces).collect() == []
    with pytest.raises(PythonException, match="from 1 to 1024"):
        pack_pieces(create_small_df(spark, [(1025,)], "length long")).collect()


def test_sample_documents_use_no_more_sequences_than_best_fit(spark, medium_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(medium_dir, "documents")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 1024)
    ]
    packed = packed_pieces(spark, medium_dir)
    assert_same_rows(
        packed.drop("sequence_id", "offset", "n_sequences", "lower_bound"), expected
    )
    counts = size_histogram([piece[3] for piece in expected], 1024)
    lengths = sequence_lengths(packed, 1024)
    assert len(lengths) <= len(best_fit_decreasing(counts))
    reported = packed.select("n_sequences", "lower_bound").distinct()
    assert collect_rows(reported) == [(len(lengths), lower_bound(counts))]


def test_encoder_input_batches_are_size_limited(spark, monkeypatch):
    max_bytes = 3 * 2**20
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def reject_large_batches(batches, size):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    monkeypatch.setattr("soundshelf.llm.packing.text_slices", reject_large_batches)
    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' the', 1000) AS text"
    )
    original_value = spark.conf.get(conf_key)
    packed = pack_pieces(split_into_pieces(docs, tokenizer_file(PACKING_TOKENIZER), 2))
    assert collect_rows(packed.groupBy("length").count()) == [(1001, 2000)]
    assert spark.conf.get(conf_key) == original_value
