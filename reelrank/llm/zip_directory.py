"""Locate the members of a ZIP or ZIP64 file with a few range reads (APPNOTE, section 4)."""

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

# Signature and struct layout of each record type. Unused fields are skipped as padding.
_END_RECORD = b"PK\x05\x06", struct.Struct("<H4xH4xIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4xQ4x")
_ZIP64_END_RECORD = b"PK\x06\x06", struct.Struct("<12xI12xQ8xQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<22xHH")

_END_BYTES = 22
_LOCATOR_BYTES = 20
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_FIELD, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_STORED, _DEFLATED = 0, 8
_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry."""

    name: str
    method: int
    is_encrypted: bool
    crc32: int
    stored_bytes: int
    header_offset: int

    @property
    def is_stored(self) -> bool:
        """Whether the content is uncompressed and unencrypted, and so supports range reads."""
        return self.method == _STORED and not self.is_encrypted


def read_directory(source: BinaryIO) -> list[ZipMember]:
    """List the members of the ZIP file ``source``. Raise ``ValueError`` if it is corrupt."""
    end_offset = _find_end_record(source)
    source.seek(end_offset)
    disk_number, n_entries, directory_offset, _ = _read_record(source, *_END_RECORD)
    source.seek(max(0, end_offset - _LOCATOR_BYTES))
    if source.read(4) == _ZIP64_LOCATOR[0]:
        source.seek(end_offset - _LOCATOR_BYTES)
        (zip64_end_offset,) = _read_record(source, *_ZIP64_LOCATOR)
        _seek_within(source, zip64_end_offset)
        disk_number, n_entries, directory_offset = _read_record(
            source, *_ZIP64_END_RECORD
        )
    if disk_number:
        raise ValueError("the ZIP file is split over several disks")
    _seek_within(source, directory_offset)
    return [_read_entry(source) for _ in range(n_entries)]


def get_content_range(source: BinaryIO, member: ZipMember) -> range:
    """Return a member's byte range using its local header, which may differ from the directory."""
    _seek_within(source, member.header_offset)
    name_length, extra_length = _read_record(source, *_LOCAL_HEADER)
    start = source.tell() + name_length + extra_length
    _seek_within(source, start + member.stored_bytes)
    return range(start, start + member.stored_bytes)


def read_member(source: BinaryIO, member: ZipMember) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks of bounded size.

    A checksum mismatch raises ``ValueError`` after the last chunk.
    """
    if member.is_encrypted or member.method not in (_STORED, _DEFLATED):
        raise ValueError(f"{member.name} is encrypted or uses an unknown compression")
    chunks = read_range(source, get_content_range(source, member))
    crc32 = 0
    for chunk in chunks if member.is_stored else inflate(chunks, -zlib.MAX_WBITS):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ValueError(f"{member.name} does not match its checksum")


def read_range(source: BinaryIO, byte_range: range) -> Iterator[bytes]:
    """Yield the bytes in ``byte_range`` in chunks of bounded size."""
    for start in byte_range[::_CHUNK_BYTES]:
        source.seek(start)
        yield _read_exactly(source, min(_CHUNK_BYTES, byte_range.stop - start))


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams in chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for pending in chunks:
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(pending, _CHUNK_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ValueError("compressed data ends early")


def _find_end_record(source: BinaryIO) -> int:
    """Return the offset of the end of central directory record whose comment ends at EOF."""
    start = max(0, source.seek(0, os.SEEK_END) - _END_BYTES - _MAX_COMMENT_BYTES)
    source.seek(start)
    tail = source.read(_END_BYTES + _MAX_COMMENT_BYTES)
    pos = len(tail)
    while (pos := tail.rfind(_END_RECORD[0], 0, pos)) >= 0:
        comment_length = int.from_bytes(
            tail[pos + _END_BYTES - 2 : pos + _END_BYTES], "little"
        )
        if pos + _END_BYTES + comment_length == len(tail):
            return start + pos
    raise ValueError("no end of central directory: not a whole ZIP file")


def _read_entry(source: BinaryIO) -> ZipMember:
    flags, method, crc32, stored_bytes, size, *lengths, offset = _read_record(
        source, *_DIRECTORY_ENTRY
    )
    name, extra, _ = (_read_exactly(source, length) for length in lengths)
    # The ZIP64 extra field holds only the values that overflowed 32 bits, in this order.
    zip64_values = _parse_zip64_extra(extra)
    values = [
        next(zip64_values, None) if n == _SEE_ZIP64 else n
        for n in (size, stored_bytes, offset)
    ]
    if None in values:
        raise ValueError("a directory entry lacks its ZIP64 field")
    encoding = "utf-8" if flags & _UTF8_NAME else "cp437"
    return ZipMember(
        name.decode(encoding), method, bool(flags & _ENCRYPTED), crc32, *values[1:]
    )


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        content = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if header_id == _ZIP64_FIELD:
            yield from struct.unpack_from(f"<{len(content) // 8}Q", content)


def _read_record(
    source: BinaryIO, signature: bytes, layout: struct.Struct
) -> tuple[int, ...]:
    if source.read(len(signature)) != signature:
        raise ValueError(f"a ZIP record {signature!r} is not where the directory says")
    return layout.unpack(_read_exactly(source, layout.size))


def _seek_within(source: BinaryIO, offset: int) -> None:
    if offset > source.seek(0, os.SEEK_END):
        raise ValueError("the ZIP directory points beyond the file")
    source.seek(offset)


def _read_exactly(source: BinaryIO, length: int) -> bytes:
    content = source.read(length)
    if len(content) < length:
        raise ValueError("the ZIP file ends early")
    return content
