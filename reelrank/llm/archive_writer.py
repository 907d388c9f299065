"""Write pages as ZIP-packaged web archives (WACZ) with deduplicated payloads."""

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import warc
from reelrank.llm.task_files import create_whole, require_supported_filesystem
from reelrank.operators.partitioning import broadcast_if_small
from reelrank.sources.storage import (
    qualify_path,
    list_dir,
    make_dir,
    materialize,
    ship_package,
    temporary_tables,
)

PAGE_ID_HEADER = "Page-ID"

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_AT_ONCE = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    records_per_package: int = 100_000,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to an empty ``folder`` and return ``(package, n_records)``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest
    id is written as the response and the rest as revisits. Ties are broken by URL, nulls sort
    lowest, and rows with the same id and URL produce identical records. A null payload is written
    as empty and a null URL as ``about:blank``. Other columns are ignored. Empty input produces no
    packages.

    Each task keeps one package's index in memory, up to ``records_per_package`` lines. Payloads are
    never split across records, so each one must fit in task memory.
    """
    spark = pages.sparkSession
    require_supported_filesystem(qualify_path(spark, folder))
    if list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("page"),
        payload.alias("payload"),
        # Deduplicate on SHA-256: the archive's SHA-1 digests are vulnerable to collision attacks.
        F.sha2(payload, 256).alias("content"),
    )
    write_partition = partial(
        _write_packages,
        folder=make_dir(spark, folder),
        records_per_package=records_per_package,
        captured_at=(captured_at or datetime.now()).astimezone(UTC),
    )
    ship_package(spark)
    with temporary_tables(spark) as persist_result:
        originals = materialize(
            rows.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page").alias("original"), F.count("*").alias("n_pages"))
            .filter(F.col("n_pages") > 1)
            .select("content", "original.id", "original.url", "n_pages")
        )
        original = F.when(F.col("n_pages").isNotNull(), F.struct("id", "url"))
        with_originals = rows.join(
            broadcast_if_small(originals), "content", "left"
        ).select(*rows.columns, F.coalesce(original, "page").alias("original"))
        # Sort so that a retried task writes the same records to the same packages.
        sorted_pages = with_originals.sortWithinPartitions(
            "page.id", "page.url", "content"
        )
        return persist_result(
            sorted_pages.mapInArrow(write_partition, "package string, n_records long")
        )


def _write_packages(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    records_per_package: int,
    captured_at: datetime,
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE)
        for row in batch.slice(start, _ROWS_AT_ONCE).to_pylist()
    )
    for package_idx, first_row in enumerate(rows):
        package = (
            f"{folder}/pages-{TaskContext.get().partitionId():05}-{package_idx:03}.wacz"
        )
        remaining_rows = (row for _, row in zip(range(records_per_package - 1), rows))
        with create_whole(package) as stream:
            n_records = _write_package(
                stream, chain([first_row], remaining_rows), captured_at
            )
        yield pa.record_batch({"package": [package], "n_records": [n_records]})


def _write_package(
    stream: BinaryIO, rows: Iterable[dict], captured_at: datetime
) -> int:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            record, entry = _build_page_record(date=date, **row)
            entry |= {
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_make_url_sort_key(entry['url'])} {timestamp} {json.dumps(entry)}\n".encode()
            )
            page_entries.append({"url": entry["url"], "ts": date})
            offset += len(record)
            yield record

    with zipfile.ZipFile(stream, "w") as package:
        resources = [
            _add_member(
                package,
                f"archive/{_ARCHIVE_NAME}",
                generate_records(),
                zipfile.ZIP_STORED,
            )
        ]
        page_lines = (f"{json.dumps(page)}\n".encode() for page in page_entries)
        resources.append(
            _add_member(package, "indexes/index.cdxj", sorted(index_lines))
        )
        resources.append(_add_member(package, "pages/pages.jsonl", page_lines))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index_lines)


def _add_member(
    package: zipfile.ZipFile,
    path: str,
    chunks: Iterable[bytes],
    compression: int = zipfile.ZIP_DEFLATED,
) -> dict:
    """Stream ``chunks`` into a new ZIP member and return its manifest entry."""
    info = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    info.compress_type = compression
    with package.open(info, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    sha256 = f"sha256:{digest.hexdigest()}"
    return {"name": name, "path": path, "hash": sha256, "bytes": info.file_size}


def _build_page_record(
    page: dict, original: dict, payload: bytes, content: str, date: str
) -> tuple[bytes, dict]:
    """Return a page's compressed WARC record and its index entry."""
    url = _escape_target_uri(page)
    digest = f"sha1:{warc.payload_digest(payload)}"
    is_revisit = page != original
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page, content),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: None if page["id"] is None else quote(str(page["id"])),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, content),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {"url": url, "mime": mime, "status": "200", "digest": digest}
    return warc.build_record(headers, block), entry


def _make_record_id(page: dict, content: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['id'], page['url'], content))).urn}>"


def _escape_target_uri(page: dict) -> str:
    """Percent-encode characters in the page's URL that could break a header or an index line."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _make_url_sort_key(url: str) -> str:
    """Return a SURT-style key (host reversed), so a site's pages sort together in the index."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
