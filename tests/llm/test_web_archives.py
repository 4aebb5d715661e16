"""Test WACZ round trips and reading packages written by other tools. All pages are synthetic."""

import gzip
import io
import json
import zipfile
from hashlib import sha1, sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from soundshelf.llm import (
    queries,
    queries_sql,
    warc_records,
    web_archives,
    zip_directory,
)
from soundshelf.llm.scratch import open_store
from soundshelf.llm.web_archives import (
    read_archive_index,
    list_wacz_packages,
    read_records,
    resolve_revisits,
    write_archives,
)
from soundshelf.operators.joins import skew_join
from soundshelf.runtime import create_small_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS

WARC_LIKE_BODY = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nPK\x05\x06"
BODIES = [
    *EDGE_CASE_TEXTS,
    WARC_LIKE_BODY,
    "é" * 500,
    "x" * 999,
    "long page " * 600_000,
]
PAGES = [
    (n - 5, f"https://www.example.com/{n}", html) for n, html in enumerate(BODIES * 2)
]
PAGES += [
    (1000 + n, f"https://example.org/{n}", "<p>much copied</p>" * 60) for n in range(60)
]
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def pages(spark, rows):
    df = create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    internal_columns = ["payload", "content", "original_id", "package"]
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *internal_columns], F.lit("extra"))
    )


def reference_report(rows: list[tuple]) -> list[tuple]:
    report = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_id = max(
            (i for i, _, other in rows if other == html and i is not None), default=None
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        report.append((page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref))
    return report


def make_external_record(url: str, body: bytes) -> bytes:
    block = b"HTTP/1.0 200 OK\nContent-Type:\n text/plain\n\n" + body
    header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: {url}\r\n"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_zip(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            is_stored = name.startswith("archive/")
            method = zipfile.ZIP_STORED if is_stored else zipfile.ZIP_DEFLATED
            archive.writestr(name, content, method)
    return file.getvalue()


@pytest.fixture(scope="module")
def packages(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("a b"))
    return write_archives(pages(spark, PAGES), output_dir, package_bytes=9000)


def test_all_pages_round_trip(packages):
    assert packages.count() > 3
    records_df = resolve_revisits(
        read_records(read_archive_index(packages), split_bytes=5000)
    )
    assert_same_rows(records_df.select(REPORT_COLUMNS), reference_report(PAGES))
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in PAGES]
    assert (
        sorted(collect_rows(records_df.select("page_id", "url", "payload"))) == expected
    )
    record_types_df = records_df.select("record_type", "intact").distinct()
    assert_same_rows(record_types_df, [("response", True), ("revisit", None)])


def test_packages_are_readable_with_standard_library(packages):
    for package, n_records in collect_rows(packages):
        with zipfile.ZipFile(open_store(package)[1]) as archive:
            assert archive.testzip() is None
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                content = archive.read(resource["path"])
                assert resource["hash"] == f"sha256:{sha256(content).hexdigest()}"
            warc, cdxj = archive.read("archive/data.warc.gz"), archive.read(
                "indexes/index.cdxj"
            )
        assert (
            cdxj.splitlines() == sorted(cdxj.splitlines())
            and cdxj.count(b"\n") == n_records
        )
        for line in cdxj.splitlines():
            entry = json.loads(line.split(b" ", 2)[2])
            record = gzip.decompress(warc[entry["offset"] :][: entry["length"]])
            assert line.startswith((b"com,example)/", b"org,example)/"))
            assert f"WARC-Target-URI: {entry['url']}\r\n".encode() in record


def test_lookup_reads_only_indexed_byte_range(spark, out):
    index_df = read_archive_index(write_archives(pages(spark, PAGES[:12]), out))
    (entry,) = index_df.filter(F.col("url") == PAGES[7][1]).collect()
    # Deliberately erase everything except the target record.
    path = Path(open_store(entry.package)[1])
    path.write_bytes(
        bytes(entry.offset) + path.read_bytes()[entry.offset :][: entry.length]
    )
    records_df = read_records(spark.createDataFrame([entry, entry], index_df.schema))
    assert collect_rows(records_df.select("page_id", "payload")) == [(2, b"one two")]


def test_handles_edge_case_ids_and_urls_with_skew_join(spark, out, monkeypatch):
    monkeypatch.setattr(
        web_archives, "measured_join", lambda *args: skew_join(*args, hot_rows=3)
    )
    body, other_body = "b" * 1000, "c" * 1000
    rows = [
        (None, None, body),
        (3, "", body),
        (3, "", body),
        (1, "!meta é\r\nX: y", body),
    ]
    rows += [(None, "u", other_body), (None, "v", other_body), (None, None, None)]
    records_df = read_records(
        read_archive_index(write_archives(pages(spark, rows), out))
    )
    assert_same_rows(records_df.select(REPORT_COLUMNS), reference_report(rows))
    expected_urls = {"about:blank", "!meta%20%C3%A9%0D%0AX:%20y", "u", "v"}
    assert {url for (url,) in collect_rows(records_df.select("url"))} == expected_urls


def test_ignores_packages_from_failed_attempts_and_previous_runs(spark, out):
    write_archives(pages(spark, PAGES[:9]), out)
    Path(out, "half-written.wacz").write_bytes(b"PK\x03\x04")
    write_archives(pages(spark, []), out)
    assert read_records(read_archive_index(list_wacz_packages(spark, out))).count() == 0


def test_reads_external_package_with_gzipped_index_and_unindexed_member(
    spark, tmp_path
):
    first, second, third = (
        make_external_record(f"urn:{n}", b"body %d" % n) for n in range(3)
    )
    entry = {
        "url": "urn:0",
        "offset": "0",
        "length": str(len(first) - 4),
        "filename": "é.warc",
    }
    members = {
        "indexes/index.cdx.gz": gzip.compress(
            f"urn:0 2021 {json.dumps(entry)}".encode()
        ),
        "archive/é.warc": first,
        "archive/more.warc.gz": gzip.compress(second) + gzip.compress(third),
    }
    (tmp_path / "crawl 1.wacz").write_bytes(make_zip(members))
    records_df = read_records(
        read_archive_index(list_wacz_packages(spark, str(tmp_path)))
    )
    expected = [(f"urn:{n}", "text/plain", b"body %d" % n, None) for n in range(3)]
    assert_same_rows(
        records_df.select("url", "content_type", "payload", "intact"), expected
    )


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 40, 0])
def test_reads_central_directory_with_and_without_zip64_fields(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {
        "archive/a": b"",
        "archive/b": b"short",
        "c": b"text " * 99,
        "archive/d": b"x" * 50,
    }
    data = make_zip(
        contents, comment=b"PK\x05\x06 looks like the end, but is a comment"
    )
    assert (b"PK\x06\x06" in data) == (limit < 100)
    file = pa.BufferReader(data)
    members = zip_directory.members(file)
    assert {
        m.name: b"".join(zip_directory.read_member(file, m)) for m in members
    } == contents


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse:
        sparse.seek(5 * 2**30)
        with zipfile.ZipFile(sparse, "w") as archive:
            archive.writestr("far", b"far away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_directory.members(file)
        assert member.header == 5 * 2**30
        assert list(zip_directory.read_member(file, member)) == [b"far away"]


def test_corrupt_package_error_includes_file_name(tmp_path):
    # These packages are deliberately corrupted.
    record = make_external_record("urn:0", b"body")
    out_of_bounds_entry = b'a 1 {"offset": 5, "length": 999, "filename": "a.warc"}'
    for data, reason in [
        (b"", "no ZIP directory"),
        (make_zip({"archive/a.warc": record})[:-1], "no ZIP directory"),
        (
            make_zip({"archive/a.warc": record}).replace(b"PK\x01\x02", b"lost"),
            "damaged",
        ),
        (make_zip({"packed/a.warc": record}), "ZIP-compressed"),
        (
            make_zip({"archive/a.warc": record, "indexes/a.cdxj": out_of_bounds_entry}),
            "points outside",
        ),
    ]:
        (tmp_path / "bad.wacz").write_bytes(data)
        with pytest.raises(ValueError, match=f"bad.wacz: .*{reason}"):
            list(web_archives._read_index_entries(str(tmp_path / "bad.wacz")))


def test_validates_records_across_chunk_boundaries():
    page = warc_records.Capture.of(1, "urn:1")
    record, _ = warc_records.encode_record(
        page, b"the payload", "2021-01-01T00:00:00Z", None
    )
    # The second record is deliberately corrupted.
    data = record + record.replace(b"the payload", b"tHe payload")
    decoded_records = warc_records.decode_records(
        data[pos : pos + 3] for pos in range(0, len(data), 3)
    )
    assert [decoded["intact"] for decoded in decoded_records] == [True, False]
    for truncated in (record[:-9], record[:30], record[1:], gzip.compress(record)[:-3]):
        with pytest.raises(ValueError):
            list(warc_records.decode_records([truncated]))


def test_archived_pages_matches_sql(spark, medium_dir):
    archived_df = queries.archived_pages(spark, medium_dir)
    assert_matches_sql(archived_df, queries_sql.ARCHIVED_PAGES, medium_dir)
