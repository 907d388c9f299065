"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

The first stage reads only each package's directory and indexes to get the byte range of every
record. These ranges can be filtered like any DataFrame. They are then partitioned by file offset,
so that many tasks can read one large package in parallel.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm import warc
from reelrank.llm.task_files import open_for_range_reads, require_supported_filesystem
from reelrank.llm.zip_directory import (
    ZipMember,
    get_content_range,
    inflate,
    read_directory,
    read_member,
    read_range,
)
from reelrank.operators.partitioning import lookup_join, spread
from reelrank.operators.ranking import first_per_key
from reelrank.sources.storage import qualify_path, ship_package

_LOCATION_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "error": pa.string(),
    }
)
_CONTENT_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_RECORD_SCHEMA = pa.unify_schemas([_LOCATION_SCHEMA, _CONTENT_SCHEMA])

_ARCHIVE_NAME_PATTERN = re.compile(r".*\.warc(\.gz)?")
_INDEX_NAME_PATTERN = re.compile(r".*\.cdxj?(\.gz)?")
# Errors raised by corrupt data. Storage failures raise OSError instead, so the task is retried.
_CORRUPTION_ERRORS = (ValueError, zlib.error)
_BATCH_BYTES, _ROW_BYTES = 4 << 20, 1000


def locate_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(package, member, offset, length, url, error)`` for each record under ``path``.

    ``offset`` is relative to the start of the package. Archive members not covered by a valid CDXJ
    index are scanned instead, and their records have a null ``url`` until read. A corrupt package,
    or a ZIP-compressed member (which cannot be range-read), produces one row with an ``error``. So
    does each corrupt byte range in a scanned member; the scan resumes at the next valid record.
    """
    require_supported_filesystem(qualify_path(spark, path))
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )

    def locate_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packages = (
            package for batch in batches for package in batch["path"].to_pylist()
        )
        rows = (
            {"package": pkg} | row
            for pkg in packages
            for row in _locate_package_records(pkg)
        )
        return _to_record_batches(rows, _LOCATION_SCHEMA)

    ship_package(spark)
    return spread(files.select("path"), "path").mapInArrow(
        locate_in_partition, from_arrow_schema(_LOCATION_SCHEMA)
    )


def read_records(locations: DataFrame, span_bytes: int = 4 << 20) -> DataFrame:
    """Range-read the records for any subset of the rows from :func:`locate_records`.

    Adds ``record_type``, ``record_id``, ``refers_to``, ``headers`` (keyed by lower-case name),
    ``payload`` and ``payload_digest``, which is computed from the bytes read. The last two are null
    for revisits; see :func:`resolve_revisits`. A corrupt record gets only an ``error``.
    Records that start in the same ``span_bytes``-sized span of a package are read by one task.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _records(row for batch in batches for row in batch.to_pylist()),
            _RECORD_SCHEMA,
        )

    ship_package(locations.sparkSession)
    spans = locations.withColumn("span", F.expr(f"offset div {span_bytes}"))
    return (
        spread(spans, "package", "span")
        .sortWithinPartitions("package", "offset")
        .select(*_LOCATION_SCHEMA.names)
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record that stores each row's payload.

    Revisits resolve to the referenced record, or null if it is missing. Other rows resolve to
    themselves. ``records`` is read more than once, so materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original_struct = F.struct(*columns)
    originals = records.filter(~is_revisit).withColumn("original", original_struct)
    targets = originals.select(F.col("record_id").alias("refers_to"), "original")
    deduped_targets = first_per_key(targets, ["refers_to"], ["refers_to"])
    return originals.unionByName(
        lookup_join(records.filter(is_revisit), deduped_targets, "refers_to", "left")
    )


def _locate_package_records(package: str) -> Iterator[dict]:
    with open_for_range_reads(package) as source:
        try:
            members = read_directory(source)
            archives = [
                member
                for member in members
                if _ARCHIVE_NAME_PATTERN.fullmatch(member.name)
            ]
            ranges = {
                archive.name: get_content_range(source, archive)
                for archive in archives
                if archive.is_stored
            }
        except _CORRUPTION_ERRORS as exc:
            yield {"error": str(exc)}
            return
        for member in archives:
            if not member.is_stored:
                yield {
                    "member": member.name,
                    "error": "the archive is not a stored member",
                }
        indexed_members = set()
        for index in (
            member for member in members if _INDEX_NAME_PATTERN.fullmatch(member.name)
        ):
            # Stream each index twice, so a corrupt one is skipped entirely without buffering it.
            try:
                new_members = {
                    row["member"]
                    for row in _read_index_locations(source, index, ranges)
                } - indexed_members
            except _CORRUPTION_ERRORS:
                continue
            yield from (
                row
                for row in _read_index_locations(source, index, ranges)
                if row["member"] in new_members
            )
            indexed_members |= new_members
        for name in sorted(ranges.keys() - indexed_members):
            yield from _scan_archive_member(source, name, ranges[name])


def _read_index_locations(
    source: BinaryIO, index: ZipMember, ranges: dict[str, range]
) -> Iterator[dict]:
    """Yield record locations from a CDXJ index (sort key, timestamp and JSON object per line)."""
    chunks = read_member(source, index)
    if index.name.endswith(".gz"):
        chunks = inflate(chunks, warc.GZIP_WINDOW_BITS)
    for line in _iter_lines(chunks):
        if not line.strip() or line.startswith(b"!meta "):
            continue
        match json.loads(line.split(b" ", 2)[-1]):
            case {
                "filename": str(name),
                "offset": offset,
                "length": length,
                "url": str(url),
            }:
                member = name if name in ranges else f"archive/{name}"
                offset = int(str(offset))
                length = int(str(length))
            case _:
                raise ValueError("an index line does not locate a record")
        if member in ranges:
            if not 0 <= offset < offset + length <= len(ranges[member]):
                raise ValueError("an index line points beyond its archive")
            yield {
                "member": member,
                "offset": ranges[member][offset],
                "length": length,
                "url": url,
            }


def _scan_archive_member(
    source: BinaryIO, member: str, remaining: range
) -> Iterator[dict]:
    magic = warc.GZIP_START if member.endswith(".gz") else warc.PLAIN_START
    while remaining:
        try:
            length, error = (
                min(
                    len(remaining),
                    warc.get_stored_length(read_range(source, remaining)),
                ),
                None,
            )
        except _CORRUPTION_ERRORS as exc:
            length, error = 1 + _find_next_valid_record(
                source, magic, remaining[1:]
            ), str(exc)
        yield {
            "member": member,
            "offset": remaining.start,
            "length": length,
            "error": error,
        }
        remaining = remaining[length:]


def _find_next_valid_record(source: BinaryIO, magic: bytes, remaining: range) -> int:
    """Return the first valid record's offset within ``remaining``, or ``len(remaining)`` if none."""
    window, bytes_read = b"", 0
    for chunk in read_range(source, remaining):
        window = window[1 - len(magic) :] + chunk
        bytes_read = bytes_read + len(chunk)
        for candidate in re.finditer(re.escape(magic), window):
            offset = bytes_read - len(window) + candidate.start()
            with suppress(*_CORRUPTION_ERRORS):
                warc.get_stored_length(read_range(source, remaining[offset:]))
                return offset
    return len(remaining)


def _records(locations: Iterable[dict]) -> Iterator[dict]:
    for package, rows in groupby(locations, itemgetter("package")):
        with open_for_range_reads(package) as source:
            for row in rows:
                yield (
                    row
                    if row["error"]
                    else row
                    | _read_record_content(source, row["offset"], row["length"])
                )


def _read_record_content(source: BinaryIO, offset: int, length: int) -> dict:
    source.seek(offset)
    try:
        headers, payload = warc.parse_record(source.read(length))
    except _CORRUPTION_ERRORS as exc:
        return {"error": str(exc)}
    content = {
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
    }
    if content["record_type"] != "revisit":
        content |= {"payload": payload, "payload_digest": warc.payload_digest(payload)}
    return content


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += _ROW_BYTES + len(row.get("payload", b""))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
