"""Encode and decode WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import json
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

NO_URL = "about:blank"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_REST = re.compile(
    r"https?://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)
_INFLATE_BYTES = 2**14


class Capture(NamedTuple):
    """The id and URL of a captured page. The URL is escaped for use in a WARC header."""

    page_id: int | None
    url: str

    @classmethod
    def of(cls, page_id: int | None, url: str | None) -> "Capture":
        return cls(page_id, quote(url, safe=punctuation) if url else NO_URL)

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic id, so a revisit in any task need not wait for its response."""
        name = f"{self.page_id} {self.url} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def encode_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> tuple[bytes, dict]:
    """Serialize a WARC record, and return its bytes and index fields.

    The record is a response or, if ``original`` is given, a revisit of it that omits the payload.
    """
    digest = f"sha1:{b32encode(sha1(payload).digest()).decode()}"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.url,
        "WARC-Payload-Digest": digest,
        "Page-Number": page.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.url,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-Number": original.page_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    mime = "warc/revisit" if original else "text/html"
    index_fields = {"url": page.url, "mime": mime, "status": "200", "digest": digest}
    return _encode_headers("WARC/1.1", headers) + block + _BLANK_LINE, index_fields


def decode_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Stream records, one at a time, from consecutive chunks of a plain or gzipped WARC file."""
    buffer = bytearray()
    headers = None
    content_length = 0
    for chunk in iter_decompressed(chunks):
        buffer += chunk
        while True:
            if headers is None:
                if not b"WARC/".startswith(buffer[:5]):
                    raise ValueError("no WARC record starts here")
                if (header_end := buffer.find(_BLANK_LINE)) < 0:
                    break
                headers = _parse_headers(buffer[:header_end])
                content_length = _parse_int(headers.get("content-length"))
                if content_length is None or content_length < 0:
                    raise ValueError("a WARC record has no length")
                del buffer[: header_end + len(_BLANK_LINE)]
            if len(buffer) < content_length + len(_BLANK_LINE):
                break
            yield _described(headers, bytes(buffer[:content_length]))
            del buffer[: content_length + len(_BLANK_LINE)]
            headers = None
    # Some indexes exclude the trailing blank line from a record's length.
    if headers is not None and len(buffer) >= content_length:
        yield _described(headers, bytes(buffer[:content_length]))
    elif buffer or headers is not None:
        raise ValueError("a WARC record is cut short")


def iter_decompressed(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members. Other input passes through unchanged."""
    chunks = iter(chunks)
    first_chunk = next(chunks, b"")
    if not first_chunk.startswith(_GZIP_MAGIC):
        yield from chain([first_chunk], chunks)
        return
    decoder = None
    for chunk in chain([first_chunk], chunks):
        for start in range(0, len(chunk), _INFLATE_BYTES):
            compressed = chunk[start : start + _INFLATE_BYTES]
            while compressed:
                decoder = decoder or zlib.decompressobj(GZIP_WINDOW)
                yield decoder.decompress(compressed)
                compressed = decoder.unused_data
                decoder = None if decoder.eof else decoder
    if decoder:
        raise ValueError("a gzip member is cut short")


def format_index_line(fields: dict, date: str) -> str:
    """Format a CDXJ line. Its SURT key reverses the host, so a site's pages sort together."""
    key = fields["url"].lower()
    if parts := _HOST_AND_REST.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))}{parts[2] or ''})/{parts[3]}"
    return f"{key} {re.sub('[^0-9]', '', date)} {json.dumps(fields)}\n"


def parse_index_entries(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse a plain or gzipped CDXJ index, yielding each line's fields and ``timestamp``."""
    partial_line = b""
    for chunk in chain(iter_decompressed(chunks), [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if line.strip() and not line.startswith(b"!meta "):
                _, timestamp, fields = line.split(b" ", 2)
                yield json.loads(fields) | {"timestamp": timestamp.decode()}


def sha1_hex(digest: str | None) -> str | None:
    """Convert a ``sha1:<base32 or hex>`` digest to lowercase hex. Return None if not SHA-1."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return None
    return b32decode(value, casefold=True).hex() if len(value) == 32 else value.lower()


def _described(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, payload, *_ = *_HTTP_BLANK_LINE.split(block, maxsplit=1), b""
        http_headers = _parse_headers(raw_headers)
    expected = sha1_hex(headers.get("warc-payload-digest"))
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = expected
        intact = None
    else:
        size = len(payload)
        digest = sha1(payload).hexdigest()
        intact = digest == expected if expected else None
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": _parse_int(headers.get("page-number")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "content_type": (http_headers or headers).get("content-type"),
        "refers_to": _parse_int(headers.get("refers-to-page-number")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "intact": intact,
        "payload": payload,
    }


def _encode_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the headers after the first line, lowercasing names and joining folded lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]+", text) else None
