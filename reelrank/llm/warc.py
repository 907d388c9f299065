"""Serialize and parse single WARC records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
# Magic bytes at the start of compressed and uncompressed records.
GZIP_START = b"\x1f\x8b\x08"
PLAIN_START = b"WARC/1."

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` in uppercase base32, the web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Build a gzip-compressed record, omitting ``headers`` whose value is None."""
    fields = headers | {"Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=GZIP_WINDOW_BITS
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers, keyed by lowercase name, and its payload.

    For an HTTP message, the payload is the undecoded body. A corrupt record raises ``ValueError``
    or ``zlib.error``.
    """
    record = (
        zlib.decompress(data, GZIP_WINDOW_BITS)
        if data.startswith(_GZIP_MAGIC)
        else data
    )
    headers, block_range = _parse_headers(record)
    if block_range.stop > len(record):
        raise ValueError("a WARC record is shorter than its Content-Length")
    block = record[block_range]
    if headers.get("content-type", "").startswith("application/http"):
        header_end = _HTTP_HEAD_END.search(block)
        block = block[header_end.end() :] if header_end else b""
    return headers, block


def get_stored_length(chunks: Iterator[bytes]) -> int:
    """Return the stored size in bytes of the first record in ``chunks``."""
    first_chunk = next(chunks)
    if not first_chunk.startswith(_GZIP_MAGIC):
        return _parse_headers(first_chunk)[1].stop + len(_BLANK_LINE)
    decompressor = zlib.decompressobj(GZIP_WINDOW_BITS)
    length = 0
    for chunk in chain([first_chunk], chunks):
        decompressor.decompress(chunk)
        length += len(chunk)
        if decompressor.eof:
            return length - len(decompressor.unused_data)
    raise ValueError("a compressed WARC record ends early")


def _parse_headers(record: bytes) -> tuple[dict[str, str], slice]:
    header_end = record.find(_BLANK_LINE)
    if header_end < 0 or not record.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    lines = _HEADER_FOLD_PATTERN.sub(
        " ", record[:header_end].decode(errors="replace")
    ).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a WARC record has no Content-Length")
    block_start = header_end + len(_BLANK_LINE)
    return headers, slice(block_start, block_start + int(headers["content-length"]))
