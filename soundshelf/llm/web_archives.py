"""Write web archives as WACZ (ZIP) packages, and read them without extraction.

A package holds WARC files under ``archive/``, stored without ZIP compression and gzipped per
record, and their CDXJ indexes under ``indexes/``. Reading takes two steps:

1. :func:`read_archive_index` parses each package's central directory, locates its members, and
   loads the indexes as a DataFrame of byte ranges within the package. Filter or join it as needed.
2. :func:`read_records` fetches only those ranges. Only the ranges are shuffled, so a large package
   is read by many tasks, and looking up a few pages reads a few kilobytes.
"""

import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from soundshelf.llm import warc_records, zip_directory
from soundshelf.llm.scratch import open_store
from soundshelf.llm.warc_records import Capture
from soundshelf.operators.joins import measured_join, skew_join
from soundshelf.runtime import materialize, materialize_with_count, task_count
from soundshelf.sources import files
from soundshelf.sources.tables import write_table

REVISIT_BYTES = 1000
PACKAGE_BYTES = 2**30
SPLIT_BYTES = 16 * 2**20
# The index is sorted in memory, so also roll over to a new package when it reaches this size.
_INDEX_BYTES = 32 * 2**20
_BATCH_BYTES, _BATCH_ROWS = 8 * 2**20, 4096
_PACKAGES_PER_TASK = 16
_GZIP_LEVEL = 3
_WARC_NAME = "data.warc.gz"

_INDEX = (
    "package string, member string, offset long, length long, url string, timestamp string, "
    "mime string, payload_digest string"
)
_RECORDS = (
    "package string, record_id string, record_type string, page_id long, url string, date string, "
    "content_type string, refers_to long, refers_to_record string, payload_bytes long, "
    "payload_digest string, intact boolean"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and list the packages.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is
    written as a response and the others as revisits of it. Null ids sort lowest, and rows tied for
    the largest id are all responses. Null html becomes an empty payload, and there is no payload
    size limit. A null or empty URL becomes ``about:blank``; spaces, control characters and
    non-ASCII are percent-encoded. Other columns are ignored, and empty input produces no packages.

    Each task attempt writes packages under unique names. Only those from successful attempts are
    recorded in the ``packages`` table in ``folder``, which is overwritten and returned.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            package = f"{folder}/{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                package, chain([first_row], rows), date, package_bytes
            )
            yield pa.record_batch({"package": [package], "records": [record_count]})

    deduplicated = _deduplicate_payloads(pages, min_revisit_bytes)
    manifest = deduplicated.mapInArrow(write_partition, "package string, records long")
    return write_table(manifest, folder, "packages")


def list_wacz_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from the :func:`write_archives` manifest, or glob for ``*.wacz``."""
    if files.exists(spark, f"{folder}/packages"):
        return spark.read.parquet(f"{folder}/packages").select("package")
    df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return df.select(F.col("path").alias("package"))


def read_archive_index(packages: DataFrame) -> DataFrame:
    """Read each indexed record's ``url``, ``timestamp``, ``mime``, ``payload_digest`` and location.

    The location is a ``package``, a ``member`` of it, and a byte ``offset`` and ``length`` within
    the package file. An unindexed WARC member yields a single entry with a null URL, so that its
    records are still read. Duplicate and null package paths are dropped. A corrupt package, or one
    with ZIP-compressed WARC members, fails the job with an error that names the package.
    """
    schema = to_arrow_schema(StructType.fromDDL(_INDEX))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for row in _rows(batches)
            for entry in _read_index_entries(row["package"])
        )
        return _to_record_batches(entries, schema)

    spark = packages.sparkSession
    path = F.col("package")
    root, cwd = (F.lit(files.qualify_path(spark, base).rstrip("/")) for base in "/.")
    qualified_path = (
        F.when(path.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), path)
        .when(path.startswith("/"), F.concat(root, path))
        .otherwise(F.concat(cwd, F.lit("/"), path))
    )
    all_paths = packages.select(qualified_path.alias("package")).dropna()
    paths, count = materialize_with_count(all_paths.distinct())
    return paths.repartition(task_count(spark, count, _PACKAGES_PER_TASK)).mapInArrow(
        scan, _INDEX
    )


def read_records(
    index: DataFrame, payloads: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records for rows of :func:`read_archive_index`. Duplicate entries are read once.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the payload as read, and
    ``intact`` indicates whether that digest matches the record's header. A revisit has a null
    ``payload`` and reports the size and digest from its headers. A malformed record fails the job.

    Args:
        payloads: Whether to include the ``payload`` column. Payloads are always read and hashed.
        split_bytes: The size of an input split, the byte range of a package assigned to one task.
    """
    ddl = f"{_RECORDS}, payload binary" if payloads else _RECORDS
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for package, entries in groupby(_rows(batches), itemgetter("package")):
            with _open_package(package) as file:
                for start, end in _coalesce_byte_ranges(entries):
                    chunks = zip_directory.read_range(file, start, end - start)
                    for record in warc_records.decode_records(chunks):
                        yield record | {"package": package}

    ranges, total_bytes = materialize_with_count(
        index.select("package", "offset", "length"), F.col("length")
    )
    num_tasks = task_count(index.sparkSession, total_bytes, split_bytes)
    partitioned = ranges.repartition(
        num_tasks, "package", F.expr(f"offset div {split_bytes}")
    )
    sorted_ranges = partitioned.sortWithinPartitions("package", "offset")
    return sorted_ranges.mapInArrow(
        lambda batches: _to_record_batches(fetch(batches), schema), ddl
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it refers to, if present in ``records``."""
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    originals = records.where(~is_revisit)
    lookup = originals.select(F.col("record_id").alias("refers_to_record"), "payload")
    lookup = lookup.dropDuplicates(["refers_to_record"])
    return originals.unionByName(
        skew_join(revisits, lookup, "refers_to_record", "record_id", "left")
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``payload``, marking duplicates with ``original_id`` and ``original_url``.

    Payloads are compared by SHA-256, because the SHA-1 that WARC uses has known collisions.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    df = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("content", F.sha2("payload", 256))
    min_page = F.min(F.struct("page_id"))
    max_page = F.max(F.struct("page_id", "url"))
    originals = (
        df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(min_page.alias("first"), max_page.alias("last"))
        .where("NOT first.page_id <=> last.page_id")
        .selectExpr(
            "content", "last.page_id AS original_id", "last.url AS original_url"
        )
    )
    joined = measured_join(
        df, originals, "content", F.xxhash64("page_id", "url"), "left"
    )
    original_id = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original_id")), F.col("original_id")
    )
    return joined.withColumn("original_id", original_id).drop("content")


def _write_package(
    package: str, rows: Iterator[dict], date: str, package_bytes: int
) -> int:
    """Stream rows into one package until it reaches a size limit, and return the record count."""
    index = []
    page_lines = ['{"format": "json-pages-1.0", "id": "pages"}\n']
    resources = []

    def encode_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        for row in rows:
            page = Capture.of(row["page_id"], row["url"])
            original = None
            if row["original_id"] is not None:
                original = Capture.of(row["original_id"], row["original_url"])
            record, fields = warc_records.encode_record(
                page, row["payload"], date, original
            )
            compressed = zlib.compress(record, _GZIP_LEVEL, warc_records.GZIP_WINDOW)
            fields |= {
                "offset": offset,
                "length": len(compressed),
                "filename": _WARC_NAME,
            }
            index.append(warc_records.format_index_line(fields, date))
            page_lines.append(json.dumps({"url": page.url, "ts": date}) + "\n")
            yield compressed
            offset = offset + len(compressed)
            index_bytes = index_bytes + len(index[-1])
            if offset >= package_bytes or index_bytes >= _INDEX_BYTES:
                return

    def add_member(
        name: str, chunks: Iterable[bytes], method: int = zipfile.ZIP_DEFLATED
    ) -> None:
        entry, digest = zipfile.ZipInfo(name), sha256()
        entry.compress_type = method
        with archive.open(entry, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        metadata = {"hash": f"sha256:{digest.hexdigest()}", "bytes": entry.file_size}
        resources.append({"name": posixpath.basename(name), "path": name, **metadata})

    fs, path = open_store(package)
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(path, None, 2**20) as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        add_member(f"archive/{_WARC_NAME}", encode_records(), zipfile.ZIP_STORED)
        add_member("indexes/index.cdxj", ["".join(sorted(index)).encode()])
        add_member("pages/pages.jsonl", ["".join(page_lines).encode()])
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        add_member("datapackage.json", [json.dumps(descriptor).encode()])
    return len(index)


def _read_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = zip_directory.members(file)
        warcs = {m.name: m for m in members if m.name.endswith((".warc", ".warc.gz"))}
        if any(member.method != zip_directory.STORED for member in warcs.values()):
            raise ValueError(
                "its WARC members are ZIP-compressed, so they cannot be read by range"
            )
        starts = {
            name: zip_directory.read_data_offset(file, member)
            for name, member in warcs.items()
        }
        unindexed = dict(warcs)

        def resolve_location(name: str, offset: int, length: int) -> dict:
            if (
                name not in warcs
                or not 0 <= offset <= offset + length <= warcs[name].size
            ):
                raise ValueError(f"its index points outside the member {name}")
            return dict(
                package=package,
                member=name,
                offset=starts[name] + offset,
                length=length,
            )

        for index in members:
            if index.name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
                for entry in warc_records.parse_index_entries(
                    zip_directory.read_member(file, index)
                ):
                    name = "archive/" + entry["filename"].removeprefix("archive/")
                    unindexed.pop(name, None)
                    entry["payload_digest"] = warc_records.sha1_hex(entry.get("digest"))
                    yield entry | resolve_location(
                        name, int(entry["offset"]), int(entry["length"])
                    )
        yield from (
            resolve_location(name, 0, member.size) for name, member in unindexed.items()
        )


def _coalesce_byte_ranges(entries: Iterable[dict]) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping byte ranges into one read. Entries must be sorted by offset."""
    start = end = 0
    for entry in entries:
        if entry["offset"] > end:
            yield start, end
            start = entry["offset"]
        end = max(end, entry["offset"] + entry["length"])
    yield start, end


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = open_store(package)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"cannot read {package}: {error}") from error


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
