"""Test that token files preserve all token ids, with documents ordered by ``doc_id``."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from soundshelf.llm.queries import FILE_TOKENIZER, token_file_index
from soundshelf.llm.texts import Ragged
from soundshelf.llm.token_files import (
    decode_numbers,
    decode_shard,
    encode_numbers,
    read_token_files,
    write_token_files,
)
from soundshelf.llm.tokenizing import TOKEN_ID_DTYPE, tokenize
from soundshelf.runtime import create_small_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, tokenizer_file
from tests.tables import read_rows

TOKEN_IDS = st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])


def expected_layout(rows: list[tuple]) -> list[tuple]:
    """Return the expected ``(doc_id, start, ids)`` tuples. ``rows`` must already be sorted."""
    tokenizer = Tokenizer.from_file(tokenizer_file(FILE_TOKENIZER))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, np.array(ids, TOKEN_ID_DTYPE).tobytes())
        for row, start, ids in zip(rows, starts, encoded)
    ]


def test_encode_numbers_produces_expected_bytes():
    control, data = encode_numbers(
        Ragged.from_lists([[1, 0x0302, 0x060504, 0x0A090807, 11]], TOKEN_ID_DTYPE)
    )
    assert control.values.tolist() == [0b11100100, 0]
    assert data.values.tolist() == [*range(1, 12), 0, 0, 0]


@given(st.lists(st.lists(TOKEN_IDS, max_size=9), max_size=6))
def test_numbers_round_trip_in_batch_and_per_row(id_lists):
    numbers = Ragged.from_lists(id_lists, TOKEN_ID_DTYPE)
    control, data = encode_numbers(numbers)
    decoded = decode_numbers(control.values, data.values, numbers.sizes)
    assert decoded.to_binary() == numbers.to_binary()
    for i, expected in enumerate(id_lists):
        row_buffers = (
            stream.values[slice(*stream.offsets[i : i + 2])]
            for stream in (control, data)
        )
        assert (
            decode_numbers(*row_buffers, np.array([len(expected)])).values.tolist()
            == expected
        )


def test_edge_case_documents_round_trip_through_sorted_shards(spark, out):
    rows = make_edge_case_rows() + [
        (2**63 - 1, "last"),
        (2**63 - 2, "nearly"),
        (-(2**63), "lowest"),
    ]
    rows = [(None, "no id"), *sorted([*rows, rows[30]])]
    tokens_df = tokenize(
        documents(spark, rows), tokenizer_file(FILE_TOKENIZER), end_id=1
    )
    write_token_files(tokens_df, out, shard_bytes=1000)
    expected = expected_layout(rows)
    assert_same_rows(read_token_files(spark, out), expected)

    shards = sorted(Path(out, "shards").iterdir())
    entries = np.concatenate(
        [e for path in shards for e, _ in decode_shard(path.read_bytes())]
    )
    assert len(shards) > 8 and entries["doc_id"][1:].tolist() == [
        id_ for id_, _ in rows[1:]
    ]
    counts = Counter(
        np.frombuffer(b"".join(row[2] for row in expected), TOKEN_ID_DTYPE).tolist()
    )
    by_frequency = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))
    assert [
        row[1:] for row in sorted(collect_rows(spark.read.parquet(f"{out}/ranks")))
    ] == by_frequency
    assert sum(path.stat().st_size for path in shards) < 1.6 * counts.total()


def test_rerun_ignores_stale_shards_and_corrupt_shards_raise(spark, out):
    for rows in ([(1, bytes(8)), (2, None)], []):
        write_token_files(create_small_df(spark, rows, "doc_id long, ids binary"), out)
        assert_same_rows(
            read_token_files(spark, out), [(1, 0, bytes(8)), (2, 2, b"")][: len(rows)]
        )
    content = min(Path(out, "shards").iterdir()).read_bytes()
    for corrupted in (content[:-1], content[1:]):
        with pytest.raises(ValueError, match="token shard"):
            list(decode_shard(corrupted))


def test_token_file_index_matches_reference_on_sample_documents(spark, small_dir):
    rows = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(small_dir, "documents")
    )
    expected = [
        (id_, start, len(ids) // 4, zlib.crc32(ids))
        for id_, start, ids in expected_layout(rows)
    ]
    assert_same_rows(token_file_index(spark, small_dir), expected)
