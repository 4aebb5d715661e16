"""Tests that CSV ingestion matches Python's csv module and quarantines invalid records."""

import csv
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from soundshelf.functions import csv_text
from soundshelf.plans import ingest
from soundshelf.runtime import materialize, create_small_df
from soundshelf.schema import DISPLAY_COLUMNS, MODEL_FEATURES, SONG_TYPES
from soundshelf.sources import deliveries
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.tables import EDGE_CASE_TEXTS, read_rows, write_tables

TYPES = {"id": "string", "name": "string", "n": "int", "x": "double"}


def make_files_df(spark, *bodies):
    return create_small_df(spark, enumerate(bodies), "file_id bigint, body string")


def test_load_song_files_matches_csv_module(spark, medium_dir, out):
    files = read_rows(medium_dir, "song_files")
    expected = []
    for file in files:
        header, records = brute_force.parse_csv(file["body"])
        if set(SONG_TYPES) <= set(header):
            songs = (brute_force.parse_song(header, record) for record in records)
            expected += [(file["file_id"], *song) for song in songs if song]
    for _ in range(2):
        assert_same_rows(
            ingest.load_song_files(spark, medium_dir, output_dir=out), expected
        )

    _, file_accepted, _, rejected_counts = zip(*brute_force.ledger(files))
    assert spark.read.parquet(f"{out}/quarantine").count() == file_accepted.count(
        False
    ) + sum(rejected_counts)
    reasons = ingest.rejection_reasons(spark, medium_dir).collect()
    assert sum(row.n_records for row in reasons) == sum(rejected_counts)
    assert sum(
        row.n_files for row in reasons if row.n_records == 0
    ) == file_accepted.count(False)


def test_inferred_types_match_csv_module(spark, medium_dir):
    def infer_narrowest_type(values: set[str]) -> str:
        if not values:
            return "unknown"
        if all(map(brute_force.INTEGER_PATTERN.fullmatch, values)):
            return "integer"
        return (
            "double"
            if all(map(brute_force.DECIMAL_PATTERN.fullmatch, values))
            else "string"
        )

    expected = []
    for file in read_rows(medium_dir, "song_files"):
        header, records = brute_force.parse_csv(file["body"])
        records = [record for record in records if len(record) == len(header)]
        for col_index, name in enumerate(header):
            dtype = infer_narrowest_type(
                {record[col_index] for record in records} - {"", "NA"}
            )
            expected.append((file["file_id"], col_index + 1, name, dtype, len(records)))
    assert_same_rows(ingest.infer_file_schemas(spark, medium_dir), expected)


def test_header_validation_requires_exact_column_names(spark, tmp_path):
    full_header = ",".join(f'"{name}"' for name in reversed(SONG_TYPES))
    bodies = [
        f"\r\n\n{full_header}\r\nbroken",
        "id,name,popularity",
        "ID,name,artists, popularity",
        None,
    ]
    files = [{"file_id": n, "body": body} for n, body in enumerate(bodies)]
    missing_features = [name for name in MODEL_FEATURES if name != "popularity"]
    assert_same_rows(
        ingest.check_file_columns(spark, write_tables(tmp_path, song_files=files)),
        [
            (0, [], [], True, True),
            (1, ["artists"], missing_features, False, True),
            (2, ["id"], list(MODEL_FEATURES), False, False),
            (3, list(DISPLAY_COLUMNS), list(MODEL_FEATURES), False, False),
        ],
    )


def test_validation_assigns_rejection_reasons(spark):
    # Deliberately corrupted synthetic records, mapped to their rejection reason (None if valid).
    reason_by_line = {
        '1e-3,"+7",, a ,': None,
        'NA,"","NA",b,': None,
        '.5,-0,12" mix\\,c,': None,
        "1,1,too few,d": "wrong number of fields",
        "1,1,too many,e,,": "wrong number of fields",
        " ": "wrong number of fields",
        '1,1,nameless,"NA",': "no id",
        '"0,5",3:05,two bad,f,': "bad number in n, x",
        "1,2147483648,too large,g,": "bad number in n",
        "1,1.0,not whole,h,": "bad number in n",
        "Infinity, 1,spelled out,i,": "bad number in n, x",
        '1d,"1\n",suffixes,j,': "bad number in n, x",
        '1,1,open,k,"and\n1,1,swallowed,l,': "quote never closes",
    }
    body = "\r\n\r\n".join(["x,n,name,id,extra", *reason_by_line])
    files_df = make_files_df(
        spark, body, "id,name\na,b", "", None, "\n\n", "id,name,n,x"
    )
    validated_df = materialize(deliveries.validate_records(files_df, TYPES))

    expected_songs = [
        (0, " a ", "", 7, 0.001),
        (0, "b", None, None, None),
        (0, "c", '12" mix\\', 0, 0.5),
    ]
    assert_same_rows(deliveries.accepted(validated_df), expected_songs)
    expected_rejects = [
        (0, n, reason, line)
        for n, (line, reason) in enumerate(reason_by_line.items(), start=1)
        if reason
    ]
    expected_rejects += [
        (1, 0, "header lacks n, x", None),
        *((n, 0, "empty file", None) for n in (2, 3, 4)),
    ]
    assert_same_rows(deliveries.get_rejected_records(validated_df), expected_rejects)
    expected_report = [
        (0, True, 3, 10),
        *((n, False, 0, 0) for n in (1, 2, 3, 4)),
        (5, True, 0, 0),
    ]
    assert_same_rows(deliveries.build_ingest_report(validated_df), expected_report)


def test_type_inference_ignores_malformed_records(spark):
    files_df = make_files_df(
        spark, 'a,b,a,\n1,NaN,NA,x\n"-2",3,,1\nshort\n1,1,1,"open', None, "only"
    )
    columns = [
        (1, "a", "integer"),
        (2, "b", "double"),
        (3, "a", "unknown"),
        (4, "", "string"),
    ]
    expected = [(0, *column, 2) for column in columns] + [(2, 1, "only", "unknown", 0)]
    assert_same_rows(deliveries.infer_types(files_df), expected)


def test_edge_case_text_round_trips_through_csv_parser(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS[1:], '"' * 50_000, "long, " * 50_000]
    tables, bodies = [], []
    for _ in range(60):
        tables.append(
            [[rng.choice(texts) + rng.choice(texts) for _ in "abc"] for _ in range(3)]
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerows(tables[-1])
        bodies.append(buffer.getvalue())
    parsed_col = F.transform(csv_text.records(F.col("body")), csv_text.fields)
    parsed_df = make_files_df(spark, *bodies).select("file_id", parsed_col)
    assert sorted(collect_rows(parsed_df)) == list(enumerate(tables))


def test_onboarding_fails_without_existing_clusters(spark, small_dir, tmp_path):
    unclustered_songs = [
        dict(row, cluster_shelf=None) for row in read_rows(small_dir, "songs")
    ]
    input_dir = write_tables(tmp_path, songs=unclustered_songs, song_files=[])
    with pytest.raises(ValueError, match="no complete song has a cluster_shelf"):
        ingest.onboard_delivered_songs(spark, input_dir)
