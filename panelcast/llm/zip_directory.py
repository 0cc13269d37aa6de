"""Locate and stream ZIP members using range reads of the central directory and local headers. Runs on executors."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_TAG = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive or record does not conform to its format."""


class Member(NamedTuple):
    """A file in a ZIP archive. Its data occupies `length` bytes at offset `start`; `size` is its uncompressed size."""

    name: str
    method: int
    start: int
    length: int
    size: int


class _RecordFormat(NamedTuple):
    """The signature of a ZIP record type and the `struct` layout of its fixed-size fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, position: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, position) or position + self.size > len(
            data
        ):
            raise CorruptArchiveError("its ZIP directory points at something else")
        return struct.unpack_from(self.layout, data, position)


# ZIP record layouts (PKWARE APPNOTE 4.3). Only the fields used here are unpacked.
_EOCD = _RecordFormat(
    b"PK\x05\x06", "<4xH4xHIIH"
)  # disk number, entry count, directory size and offset, comment length
_ZIP64_EOCD_LOCATOR = _RecordFormat(
    b"PK\x06\x07", "<8xQ4x"
)  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = _RecordFormat(
    b"PK\x06\x06", "<16xI12xQQQ"
)  # disk number, entry count, directory size and offset
_CENTRAL_DIRECTORY_HEADER = _RecordFormat(
    b"PK\x01\x02", "<8xHH8xIIHHH8xI"
)  # flags, method, both sizes, name/extra/comment lengths, offset
_LOCAL_FILE_HEADER = _RecordFormat(
    b"PK\x03\x04", "<26xHH"
)  # file name and extra field lengths
_EXTRA_FIELD_HEADER = _RecordFormat(b"", "<HH")  # tag and size of an extra field


def read_members(package: pa.NativeFile) -> list[Member]:
    """Return the archive's members in central directory order."""
    n_entries, size, offset = _find_central_directory(package)
    directory = read_range(package, offset, size)
    position = 0
    members = []
    for _ in range(n_entries):
        (
            flags,
            method,
            compressed_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _CENTRAL_DIRECTORY_HEADER.unpack(directory, position)
        if flags & _ENCRYPTED:
            raise CorruptArchiveError("its members are encrypted")
        extra_offset = position + _CENTRAL_DIRECTORY_HEADER.size + name_len
        name = directory[extra_offset - name_len : extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        size, compressed_size, header_offset = _resolve_zip64_values(
            (size, compressed_size, header_offset),
            directory[extra_offset : extra_offset + extra_len],
        )
        # The local header has its own extra fields, so it must be read to find the data offset.
        start = (
            header_offset
            + _LOCAL_FILE_HEADER.size
            + sum(
                _LOCAL_FILE_HEADER.unpack(
                    read_range(package, header_offset, _LOCAL_FILE_HEADER.size)
                )
            )
        )
        members.append(Member(name, method, start, compressed_size, size))
        position = extra_offset + extra_len + comment_len
    return members


def read_range(package: pa.NativeFile, start: int, length: int) -> bytes:
    """Read exactly `length` bytes at offset `start`."""
    if start + length > package.size():
        raise CorruptArchiveError("it is cut short")
    return package.read_at(length, start)


def stream_member(
    package: pa.NativeFile, member: Member, skip: int = 0
) -> Iterator[bytes]:
    """Stream a member's content in bounded-size chunks. `skip` is only valid for uncompressed (`STORED`) members."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    end = member.start + member.length
    chunk_starts = range(member.start + skip, end, _CHUNK_BYTES)
    chunks = (
        read_range(package, start, min(_CHUNK_BYTES, end - start))
        for start in chunk_starts
    )
    return inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress concatenated streams in bounded-size chunks. `wbits` selects the zlib, gzip or raw deflate format."""
    decompressor = zlib.decompressobj(wbits)
    in_stream = False
    for chunk in chunks:
        while chunk or in_stream:
            decompressed = decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            in_stream = not decompressor.eof
            yield decompressed
            if not in_stream:
                decompressor = zlib.decompressobj(wbits)
            elif not (chunk or decompressed):
                break
    if in_stream:
        raise CorruptArchiveError("its compressed data end early")


def _find_central_directory(package: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        package.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(package, package.size() - tail_size, tail_size)
    # The signature can also appear inside a comment. The real EOCD record is the one whose comment ends at EOF.
    eocd_offset = tail.find(_EOCD.signature)
    while (
        0 <= eocd_offset <= tail_size - _EOCD.size
        and eocd_offset + _EOCD.size + _EOCD.unpack(tail, eocd_offset)[-1] != tail_size
    ):
        eocd_offset = tail.find(_EOCD.signature, eocd_offset + 1)
    if not 0 <= eocd_offset <= tail_size - _EOCD.size:
        raise CorruptArchiveError("it has no ZIP directory")
    disk_number, *directory_info, _ = _EOCD.unpack(tail, eocd_offset)
    if (
        locator_offset := eocd_offset - _ZIP64_EOCD_LOCATOR.size
    ) >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR.signature, locator_offset):
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, locator_offset)
        disk_number, *directory_info = _ZIP64_EOCD.unpack(
            read_range(package, zip64_eocd_offset, _ZIP64_EOCD.size)
        )
    if disk_number:
        raise CorruptArchiveError("it spans several files")
    return tuple(directory_info)


def _resolve_zip64_values(
    values: tuple[int, ...], extra_fields: bytes
) -> tuple[int, ...]:
    """Replace an entry's 32-bit overflow sentinels, in order, with the 64-bit values from its ZIP64 extra field."""
    position = 0
    while position + _EXTRA_FIELD_HEADER.size <= len(extra_fields):
        tag, size = _EXTRA_FIELD_HEADER.unpack(extra_fields, position)
        position += _EXTRA_FIELD_HEADER.size
        if tag == _ZIP64_TAG and min(size, len(extra_fields) - position) >= 8 * (
            n_sentinels := values.count(_ZIP64_SENTINEL)
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{n_sentinels}Q", extra_fields, position)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        position += size
    return values
