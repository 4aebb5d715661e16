"""Tests for exact deduplication with Grace hashing, both in memory and with spill files."""

import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from soundshelf.llm import exact_dedup, queries, queries_sql
from soundshelf.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    grace_merge,
    table_entries,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
)


def make_duplicate_rows() -> list[tuple]:
    """Build edge-case rows plus uppercase duplicates and a hot key making up a third of all rows."""
    rows = make_edge_case_rows()
    rows += [
        (10_000 + n, text and text.upper()) for n, (_, text) in enumerate(rows[::2])
    ]
    return rows + [(20_000 + n, "Very Common") for n in range(len(rows) // 2)]


def group_duplicates(rows: list[tuple]) -> dict[str, list[int]]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    return groups


def records(texts: list[str], batch_size: int = 50) -> list[pa.RecordBatch]:
    columns = {"doc_id": range(len(texts)), "text": texts, "copies": [1] * len(texts)}
    return pa.table(columns).to_batches(batch_size)


def test_hash_collisions_do_not_merge_distinct_texts():
    texts = ["a", "b", "a", "ab", "", "b", "c" * 999 + "d", "c" * 1000, ""]
    for hashes in (np.zeros(9, np.uint64), np.full(9, 18, np.uint64)):
        entries = table_entries(pa.array(texts), hashes)
        assert [texts[index] for index in entries] == texts and len(
            set(entries)
        ) == len(set(texts))


def test_splits_buckets_until_they_fit_and_removes_spill_files(tmp_path, monkeypatch):
    rng = random.Random(0)
    texts = (
        rng.choices([generate_text(rng, 20) for _ in range(1500)], k=4000)
        + ["hot"] * 2000
    )
    rng.shuffle(texts)
    hashes_spy = Mock(wraps=exact_dedup.content_hashes)
    entries_spy = Mock(wraps=table_entries)
    monkeypatch.setattr(exact_dedup, "content_hashes", hashes_spy)
    monkeypatch.setattr(exact_dedup, "table_entries", entries_spy)
    merged = pa.Table.from_batches(
        grace_merge(records(texts), str(tmp_path), table_bytes=4000)
    )
    expected = [
        (max(ids), text, len(ids))
        for text, ids in group_duplicates(enumerate(texts)).items()
    ]
    assert_same_rows(collect_rows(merged), expected)
    assert max(call.kwargs["seed"] for call in hashes_spy.call_args_list) >= 2
    assert max(call.args[0].nbytes for call in entries_spy.call_args_list) < 2 * 4000
    assert not list(tmp_path.iterdir())


def test_map_side_merge_collapses_hot_key_to_one_record():
    texts = ["hot" if n % 3 == 0 else f"text {n}" for n in range(3000)]
    merged_rows = collect_rows(
        pa.concat_tables(exact_dedup.merge_without_spilling(records(texts), 4000))
    )
    assert len(merged_rows) == 2001 and (2997, "hot", 1000) in merged_rows


def test_duplicates_of_text_larger_than_hash_table_do_not_spill(tmp_path):
    merged = grace_merge(
        records(["x" * 5000] * 200), str(tmp_path / "unused"), table_bytes=1000
    )
    assert collect_rows(pa.Table.from_batches(merged)) == [(199, "x" * 5000, 200)]
    assert not (tmp_path / "unused").exists()


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 1000])
def test_assigns_every_row_to_its_duplicate_group(spark, table_bytes):
    rows = make_duplicate_rows()
    groups = group_duplicates(rows).values()
    expected = [
        (id_, max(ids), len(ids), id_ == max(ids)) for ids in groups for id_ in ids
    ]
    assert_same_rows(
        find_duplicate_groups(documents(spark, rows), table_bytes).drop("digest"),
        expected,
    )


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 3000])
def test_deduplication_preserves_all_columns(spark, table_bytes):
    rows = make_duplicate_rows()
    docs = documents(spark, rows).select("*", F.array("doc_id").alias("copies"))
    deduped_df = drop_exact_duplicates(docs, table_bytes)
    expected_ids = [max(ids) for ids in group_duplicates(rows).values()]
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df,
        [
            (id_, dict(rows)[id_], *["extra"] * len(CONFLICTING_COLUMNS), [id_])
            for id_ in expected_ids
        ],
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (None, "b"), (-5, "B"), (None, "c"), (None, "c")]
    )
    assert_same_rows(
        drop_exact_duplicates(docs).drop(*CONFLICTING_COLUMNS),
        [(1, "a"), (-5, "B"), (None, "c")],
    )
    expected_groups = [(1, 1, 2, True), (None, None, 2, True)] * 2
    expected_groups += [(None, -5, 2, False), (-5, -5, 2, True)]
    assert_same_rows(find_duplicate_groups(docs).drop("digest"), expected_groups)


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, medium_dir):
    result_df = queries.exact_copies(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_COPIES, medium_dir)
