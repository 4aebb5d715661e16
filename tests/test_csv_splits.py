"""Tests that reading a large CSV file in parallel splits matches a single-task read."""

import gzip
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soundshelf.plans import lookup, lookup_sql, storage, storage_sql
from soundshelf.sources import csv_files, csv_splits
from soundshelf.sources.csv_files import read_csv
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    collect_rows,
)
from tests.tables import EDGE_CASE_TEXTS, read_rows, write_tables

SINGLE_LINE_TEXTS = [
    text for text in EDGE_CASE_TEXTS if text != "NA" and not {*(text or "")} & {*"\r\n"}
]
# The last synthetic value is a single field that looks like several CSV records.
MULTILINE_TEXTS = [
    "two\nlines",
    "\n",
    '"\n"',
    "lone\rreturn",
    "\n\n,",
    '1,"a",2.5\n2,"b",3.5\n' * 6,
]


@pytest.fixture(autouse=True)
def tiny_splits(spark_settings, monkeypatch):
    spark_settings({"spark.sql.files.maxPartitionBytes": 3000})
    spark_settings({"spark.sql.files.openCostInBytes": 1})
    monkeypatch.setattr(csv_files, "SPLIT_FILE_BYTES", (3000, 3000))


def generate_rows(texts: list, start_id: int = 0, n_rows: int = 900) -> list[tuple]:
    rng = random.Random(start_id)
    return [(n, rng.choice(texts), n / 4) for n in range(start_id, start_id + n_rows)]


def field(text: str | None) -> str:
    return "NA" if text is None else '"' + text.replace('"', '""') + '"'


def to_csv_bytes(rows: list[tuple], line_end: str = "\n") -> bytes:
    return line_end.join(
        ["n,name,x", *(f"{n},{field(text)},{x}" for n, text, x in rows)]
    ).encode()


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "texts",
    [SINGLE_LINE_TEXTS, SINGLE_LINE_TEXTS + MULTILINE_TEXTS * 5],
    ids=["plain", "breaks"],
)
def test_splits_large_file_and_infers_schema(spark, tmp_path, texts, line_end):
    rows = generate_rows(texts)
    (tmp_path / "songs.csv").write_bytes(b"\xef\xbb\xbf" + to_csv_bytes(rows, line_end))
    df = read_csv(spark, str(tmp_path / "songs.csv"))
    assert df.dtypes == [("n", "int"), ("name", "string"), ("x", "double")]
    assert_same_rows(df, rows)
    assert count_nonempty_partitions(df) >= 5 and "Exchange" not in explain_plan(df)
    assert ("MapInArrow" in explain_plan(df)) == (texts != SINGLE_LINE_TEXTS)


def test_read_strategy_is_chosen_per_file(spark, tmp_path, spark_settings):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    regular_rows, stray_quote_rows, long_rows = (
        generate_rows(MULTILINE_TEXTS, start_id, 300) for start_id in (0, 1000, 2000)
    )
    gzip_rows = generate_rows(MULTILINE_TEXTS, 3000, 2000)
    small_file_rows = generate_rows(MULTILINE_TEXTS, 9000, 9)
    stray_quote_rows[3], stray_quote_rows[200] = (1003, 'the 12" mix', 0.5), (
        1200,
        '7"',
        0.5,
    )
    long_rows[5] = (2005, "longer than a split\n" * 400, 0.5)
    unquoted_csv = (
        to_csv_bytes(stray_quote_rows)
        .replace(b'"the 12"" mix"', b'the 12" mix')
        .replace(b'"7"""', b'7"')
    )
    contents = {
        "a [1].csv": to_csv_bytes(regular_rows) + b"\n\n",
        "b.csv": unquoted_csv,
        "c.csv": to_csv_bytes(long_rows),
    }
    contents |= {
        "d.csv.gz": gzip.compress(to_csv_bytes(gzip_rows)),
        "e.csv": to_csv_bytes(small_file_rows),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("n int, name string, x double")
    )
    # Split boundaries were fixed by the initial file scan, so this change must not affect them.
    spark_settings({"spark.sql.files.maxPartitionBytes": 1234})
    assert_same_rows(
        df, regular_rows + stray_quote_rows + long_rows + gzip_rows + small_file_rows
    )
    partitions_df = df.select(F.expr("n div 1000"), F.spark_partition_id()).distinct()
    partition_counts = dict(
        collect_rows(partitions_df.groupBy(partitions_df.columns[0]).count())
    )
    assert partition_counts[0] >= 4 and partition_counts[1] == partition_counts[2] == 1


@pytest.mark.parametrize(
    "texts", [SINGLE_LINE_TEXTS, MULTILINE_TEXTS], ids=["plain", "breaks"]
)
def test_split_read_fails_on_malformed_record(spark, tmp_path, texts):
    (tmp_path / "songs.csv").write_bytes(
        to_csv_bytes([*generate_rows(texts), ("3:05", "", 0.5)])
    )
    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("n int, name string, x double")
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        df.collect()


@settings(deadline=None)
@given(
    st.lists(st.text('a,"\r\n', max_size=6), max_size=12),
    st.integers(1, 5),
    st.booleans(),
)
def test_record_boundaries_are_independent_of_batch_size(texts, batch_size, use_crlf):
    records = [f"1,{field(text)}".encode() for text in texts]
    lines = b"".join(record + b"\r" * use_crlf + b"\n" for record in records).split(
        b"\n"
    )[:-1]
    chunks = (
        b"\n".join(lines[i : i + batch_size]) + b"\n"
        for i in range(0, len(lines), batch_size)
    )
    batches = csv_splits._iter_records(chunks, drop_cr=True)
    assert [record for batch in batches for record in batch.to_pylist()] == records


def test_exported_catalog_round_trips_through_split_read(spark, awkward_dir):
    exported_df = storage.export_songs_csv(spark, awkward_dir)
    assert_matches_sql(exported_df, storage_sql.EXPORT_SONGS_CSV, awkward_dir)
    assert count_nonempty_partitions(exported_df) > 10


def test_job_accepts_split_csv_input(spark, small_dir, tmp_path, spark_settings):
    spark_settings({"spark.sql.files.maxPartitionBytes": 40_000})
    input_dir = write_tables(
        tmp_path / "exported", pick_lists=read_rows(small_dir, "pick_lists")
    )
    storage.export_songs_csv(spark, small_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        lookup.picked_songs(spark, input_dir), lookup_sql.PICKED_SONGS, small_dir
    )
