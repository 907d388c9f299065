"""Tests for WACZ web archives: lossless round trips, third-party layouts and corrupt files."""

import gzip
import io
import json
import random
import re
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.llm import archive_writer, zip_directory
from reelrank.llm.archive_reader import locate_records, read_records, resolve_revisits
from reelrank.llm.archive_writer import write_archives
from reelrank.llm.task_files import create_whole
from reelrank.sources.storage import materialize
from tests.llm.helpers import table

SCHEMA = "page_id long, url string, html string, payload int"


class CountingFile(io.BytesIO):
    n_read = 0

    def read(self, size=-1):
        content = super().read(size)
        self.n_read += len(content)
        return content


def make_zip(members: dict[str, bytes], deflated=(), comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(name, data, zipfile.ZIP_DEFLATED * (name in deflated))
    return buffer.getvalue()


def make_uncompressed_record(payload: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return header + payload + b"\r\n\r\n"


def build_index(filename: str, records: list[bytes]) -> bytes:
    lines, offset = [], 0
    for record in records:
        entry = {
            "url": "u",
            "filename": filename,
            "offset": str(offset),
            "length": str(len(record)),
        }
        lines.append(f"example)/ 20240101000000 {json.dumps(entry)}")
        offset += len(record)
    return "\n".join(lines).encode()


@pytest.mark.parametrize("wide", [False, True], ids=["zip", "zip64"])
def test_lists_members_without_reading_entire_file(monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "große.bin": random.Random(1).randbytes(2_000_000),
        "a": b"",
        "b": b"word " * 99_999,
    }
    source = CountingFile(
        make_zip(members, deflated=["b"], comment=b"PK\x05\x06 in a comment" * 3)
    )
    assert (b"PK\x06\x06" in source.getvalue()[-200:]) == wide
    entries = zip_directory.read_directory(source)
    assert source.n_read < 70_000
    assert {
        entry.name: b"".join(zip_directory.read_member(source, entry))
        for entry in entries
    } == members


def test_reads_package_larger_than_4_gib(tmp_path):
    with open(tmp_path / "sparse.wacz", "w+b") as source:
        source.seek(5 << 30)
        with zipfile.ZipFile(source, "w") as package:
            package.writestr("far", b"away")
        (member,) = zip_directory.read_directory(source)
        assert member.header_offset == 5 << 30
        assert b"".join(zip_directory.read_member(source, member)) == b"away"


@pytest.mark.parametrize(("min_revisit_bytes", "broadcast"), [(0, True), (3, False)])
def test_round_trip_preserves_pages(
    spark, tmp_path, monkeypatch, min_revisit_bytes, broadcast
):
    if not broadcast:
        monkeypatch.setattr(
            archive_writer, "broadcast_if_small", lambda df: df.hint("merge")
        )
    pages = [(n, f"http://hot.example/{n}", "<p>same</p>") for n in range(40)]
    pages += [
        (50, "http://odd.example/ü x\r\nWARC-Type: y", "é\r\n\r\nWARC/1.1\r\n\r\n"),
        (51, None, None),
        (52, "", ""),
        (53, "http://long.example", "<b>long</b>" * 600_000),
        (None, "http://none.example", "<p>same</p>"),
        *[(54, "http://twice.example", "twice")] * 2,
        (3, "http://again.example", "twice"),
    ]
    output_dir = str(tmp_path / "my archives 100%")
    packages = write_archives(
        table(spark, SCHEMA, pages), output_dir, min_revisit_bytes, 4
    ).collect()
    assert sum(package.n_records for package in packages) == len(pages)
    assert max(package.n_records for package in packages) == 4
    for path in (tmp_path / output_dir).iterdir():
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None

    records_df = materialize(
        read_records(locate_records(spark, output_dir), span_bytes=500)
    )
    records_df = records_df.withColumn(
        "page_id", F.col("headers")["page-id"].cast("long")
    )
    resolved_rows = resolve_revisits(records_df, "page_id", "payload").collect()
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id or 0
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        ]
        original_id = (
            max(matching_ids) if len(payload) >= min_revisit_bytes else page_id
        )
        expected[
            page_id,
            "response" if original_id == page_id else "revisit",
            original_id,
            payload,
        ] += 1
    assert (
        Counter((row.page_id, row.record_type, *row.original) for row in resolved_rows)
        == expected
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, SCHEMA, pages), output_dir)


def test_reads_alternative_layouts_and_isolates_corruption(spark, tmp_path):
    raw_records = [
        make_uncompressed_record(payload)
        for payload in (b"one", b"", random.Random(2).randbytes(150_000))
    ]
    gzip_records = [gzip.compress(record) for record in raw_records]
    archive = {"archive/a.warc.gz": b"".join(gzip_records)}
    index = build_index("a.warc.gz", gzip_records)
    # The last six packages are deliberately corrupted for this test.
    corrupt_warc = b"".join(gzip_records).replace(
        gzip_records[0][12:20], b"\xff" * 8, 1
    )
    second_offset_field = b'"offset": "%d"' % len(gzip_records[0])
    wrong_offset_zip = make_zip(archive | {"i.cdxj": index}).replace(
        second_offset_field, re.sub(rb"\d", b"0", second_offset_field)
    )
    packages = {
        "gzip_index": (
            make_zip(archive | {"indexes/i.cdx.gz": gzip.compress(index)}),
            3,
            0,
        ),
        "no_index": (make_zip(archive | {"b.warc": b"".join(raw_records)}), 6, 0),
        "two_indexes": (
            make_zip(archive | {"i.cdxj": index, "j.cdxj": index}, ["i.cdxj"]),
            3,
            0,
        ),
        "nothing": (make_zip({}), 0, 0),
        "deflated": (make_zip(archive, deflated=archive), 0, 1),
        "bad_index": (make_zip(archive | {"i.cdxj": index + b"\nbroken"}), 3, 0),
        "wrong_offset": (wrong_offset_zip, 3, 0),
        "bad_record": (
            make_zip({"archive/a.warc.gz": corrupt_warc, "i.cdxj": index}),
            2,
            1,
        ),
        "short_archive": (make_zip({"a.warc.gz": b"".join(gzip_records)[:-9]}), 2, 1),
        "cut_off": (make_zip(archive)[:-30], 0, 1),
        "no_zip": (b"PK", 0, 1),
    }
    expected = Counter()
    for name, (content, n_valid, n_errors) in packages.items():
        (tmp_path / f"{name}.wacz").write_bytes(content)
        expected += Counter(
            {(name, "resource", False): n_valid, (name, None, True): n_errors}
        )
    rows = read_records(locate_records(spark, str(tmp_path))).collect()
    package_names = [
        row.package.rpartition("/")[2].removesuffix(".wacz") for row in rows
    ]
    assert (
        Counter(
            (n, row.record_type, bool(row.error)) for n, row in zip(package_names, rows)
        )
        == expected
    )
    assert {len(row.payload) for row in rows if not row.error} == {3, 0, 150_000}


def test_scan_recovers_all_valid_records_after_corruption(spark, tmp_path):
    members, expected = {}, []
    for name, encode in {"a.warc": bytes, "b.warc.gz": gzip.compress}.items():
        valid_record = encode(make_uncompressed_record(b"sound"))
        # Synthetic corruption: partial record headers, and segments ending near a chunk boundary.
        partial_header = b"?" + valid_record[:9] + b"\xff\xff\r\n\r\n"
        corrupt_segments = [
            partial_header,
            *(b"?" * length for length in range(65_529, 65_539)),
        ]
        parts = [
            part for segment in corrupt_segments for part in (valid_record, segment)
        ]
        members[name] = b"".join(parts)
        expected += [
            (name, len(part), b"sound" if part == valid_record else None)
            for part in parts
        ]
    (tmp_path / "damaged.wacz").write_bytes(make_zip(members))
    rows = (
        read_records(locate_records(spark, str(tmp_path)))
        .orderBy("member", "offset")
        .collect()
    )
    assert [(row.member, row.length, row.payload) for row in rows] == expected
    assert all(bool(row.error) == (row.payload is None) for row in rows)


def test_interrupted_write_leaves_no_partial_package(spark, tmp_path):
    assert write_archives(table(spark, SCHEMA, []), str(tmp_path)).isEmpty()
    with pytest.raises(OSError, match="made-up"), create_whole(
        f"file:{tmp_path}/a.wacz"
    ) as stream:
        stream.write(b"PK")
        raise OSError("made-up loss of an executor")
    assert read_records(locate_records(spark, str(tmp_path))).isEmpty()


def test_unsupported_filesystem_fails_fast(spark):
    unsupported_uri = "http://archives.invalid/pages"
    with pytest.raises(ValueError, match="tasks cannot open"):
        write_archives(spark.range(0), unsupported_uri)
    with pytest.raises(ValueError, match="tasks cannot open"):
        locate_records(spark, unsupported_uri)
