"""Locate ZIP members from the central directory using a few range reads, without extraction.

Record layouts follow PKWARE's APPNOTE, sections 4.3 and 4.5.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_CHUNK_BYTES = 4 * 2**20


class _RecordFormat(NamedTuple):
    """A ZIP record type: its signature and the ``struct`` format of the fields used here."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset)


_END = _RecordFormat(b"PK\x05\x06", "<4x H 4x H I I H")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8x Q 4x")
_ZIP64_END = _RecordFormat(b"PK\x06\x06", "<16x I 12x Q Q Q")
_ENTRY = _RecordFormat(b"PK\x01\x02", "<8x H H 4x I I I H H H 8x I")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26x H H")
_EXTRA_HEADER = _RecordFormat(b"", "<H H")
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF


class Member(NamedTuple):
    """A file in a ZIP archive. ``header`` is the byte offset of its local header."""

    name: str
    method: int
    crc32: int
    size: int
    packed_size: int
    header: int


def members(file: pa.NativeFile) -> list[Member]:
    """List the central directory entries. Raise if the ZIP is corrupt, multi-part or encrypted."""
    count, size, start = _locate_central_directory(file)
    directory = file.read_at(size, start)
    offset = 0
    entries = []
    for _ in range(count):
        flags, method, crc32, compressed_size, size, *lengths, header_offset = (
            _ENTRY.fields(directory, offset)
        )
        name_end = offset + _ENTRY.size + lengths[0]
        name = directory[name_end - lengths[0] : name_end]
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        resolved = _resolve_zip64_values(
            (size, compressed_size, header_offset),
            directory[name_end : name_end + lengths[1]],
        )
        entries.append(Member(name, method, crc32, *resolved))
        offset += _ENTRY.size + sum(lengths)
    return entries


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the byte offset of a member's data.

    This requires the local header, whose extra fields may differ from the central directory's.
    """
    size = _LOCAL_HEADER.size
    return (
        member.header
        + size
        + sum(_LOCAL_HEADER.fields(file.read_at(size, member.header)))
    )


def read_range(file: pa.NativeFile, start: int, length: int) -> Iterator[bytes]:
    """Read a byte range in chunks of at most ``READ_CHUNK_BYTES``."""
    for offset in range(start, start + length, READ_CHUNK_BYTES):
        chunk_size = min(READ_CHUNK_BYTES, start + length - offset)
        chunk = file.read_at(chunk_size, offset)
        if len(chunk) < chunk_size:
            raise ValueError("the file ends inside a member")
        yield chunk


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's decompressed content. The CRC-32 is verified after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} has the unknown method {member.method}"
        )
    decompress = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress if member.method else bytes
    )
    crc32 = 0
    for chunk in map(
        decompress, read_range(file, read_data_offset(file, member), member.packed_size)
    ):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ValueError(f"the member {member.name} fails its checksum")


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd = _find_end_record(tail)
    disk_number, *directory_info, _ = _END.fields(tail, eocd)
    if eocd >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, eocd - locator_size
    ):
        (zip64_eocd,) = _ZIP64_LOCATOR.fields(tail, eocd - locator_size)
        disk_number, *directory_info = _ZIP64_END.fields(
            file.read_at(_ZIP64_END.size, zip64_eocd)
        )
    if disk_number:
        raise ValueError("the ZIP file is one part of several")
    return directory_info


def _find_end_record(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record in ``tail``.

    The signature can also appear in the archive comment, so the comment length is checked too.
    """
    limit = max(0, len(tail) - _END.size + len(_END.signature))
    while (offset := tail.rfind(_END.signature, 0, limit)) >= 0:
        if offset + _END.size + _END.fields(tail, offset)[-1] == len(tail):
            return offset
        limit = offset
    raise ValueError("there is no ZIP directory")


def _resolve_zip64_values(values: tuple[int, ...], extras: bytes) -> list[int]:
    """Replace ``values`` that overflowed 32 bits with those in the ZIP64 extra field, in order."""
    overflow_count = values.count(_SEE_ZIP64)
    offset = 0
    while overflow_count and offset + _EXTRA_HEADER.size <= len(extras):
        header_id, size = _EXTRA_HEADER.fields(extras, offset)
        offset += _EXTRA_HEADER.size
        if header_id == _ZIP64_EXTRA and 8 * overflow_count <= min(
            size, len(extras) - offset
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extras, offset)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        offset += size
    return list(values)
