"""Tests for CSV ingestion, schema validation and table storage. Malformed files are synthetic."""

import csv
import gzip
import io
import random
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from reelrank.plans.ingest import ingest_links_csv, ingest_metadata_csv
from reelrank.sources import deliveries, storage
from reelrank.sources.csv_files import CsvFiles
from reelrank.sources.schemas import CATALOG_COLUMNS, SchemaError, check_schema
from reelrank.sources.tables import read_table
from reelrank.streaming.catalog import stream_metadata_files
from tests.helpers import configured, create_df, read_input_rows, collect_sorted

pytestmark = pytest.mark.also_awkward


def parse_with_python_csv(data_dir: str, kind: str, columns) -> dict[tuple, tuple]:
    """Parse the export files with Python's CSV reader, keyed by file ID and record number."""
    records = {}
    for file in read_input_rows(data_dir, "export_files"):
        if file["kind"] != kind:
            continue
        # Mask lone carriage returns, which Python's reader would treat as record terminators.
        content = re.sub(
            "\r(?!\n)", "\x01", (file["content"] or "").removeprefix("\ufeff")
        )
        lines = [line for line in csv.reader(io.StringIO(content, newline="")) if line]
        for record_number, line in enumerate(lines[1:], 1):
            fields = dict(
                zip(lines[0], (field.replace("\x01", "\r") for field in line))
            )
            values = (fields.get(name, "") for name in columns)
            records[file["file_id"], record_number] = tuple(
                None if value in deliveries.NULL_MARKERS else value for value in values
            )
    return records


def parse_integer(text: str | None, pattern: str = r" *[+-]?[0-9]+ *") -> int | None:
    value = int(Decimal(text)) if re.fullmatch(pattern, text or "") else None
    return value if value is not None and -(2**63) <= value < 2**63 else None


def index_by_record(df) -> dict[tuple, tuple]:
    rows = df.collect()
    records = {row[:2]: row[2:] for row in rows}
    assert len(records) == len(rows)
    return records


def test_ingest_metadata_csv(spark, data_dir, tmp_path):
    ingest_metadata_csv(spark, data_dir, output_dir=tmp_path)
    result = ingest_metadata_csv(spark, data_dir, output_dir=tmp_path)
    assert index_by_record(result) == parse_with_python_csv(
        data_dir, "metadata", result.columns[2:]
    )
    stored = spark.read.parquet(f"{tmp_path}/raw_catalog")
    assert index_by_record(stored) == parse_with_python_csv(
        data_dir, "metadata", CATALOG_COLUMNS
    )


def test_ingest_links_csv(spark, data_dir, tmp_path):
    expected = {}
    for key, (raw_movie_id, raw_imdb_id, raw_tmdb_id) in parse_with_python_csv(
        data_dir, "links", deliveries.LINK_COLUMNS
    ).items():
        tmdb_id = parse_integer(
            raw_tmdb_id, r" *[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)? *"
        )
        expected[key] = (
            parse_integer(raw_movie_id),
            parse_integer(raw_imdb_id),
            tmdb_id,
            tmdb_id is not None,
        )
    assert (
        index_by_record(ingest_links_csv(spark, data_dir, output_dir=tmp_path))
        == expected
    )
    ids = sorted({(link[2],) for link in expected.values() if link[3]})
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/link_ids")) == ids


def test_streamed_records_match_per_file_counts(spark, data_dir, tmp_path):
    records = parse_with_python_csv(data_dir, "metadata", ["id"])
    accepted = {
        key for key, (raw_id,) in records.items() if parse_integer(raw_id) is not None
    }
    groups = (set(records), accepted, set(records) - accepted)
    counts = [Counter(file_id for file_id, _ in group) for group in groups]
    expected = [
        (
            file["file_id"],
            file["file_name"],
            *(count[file["file_id"]] for count in counts),
        )
        for file in read_input_rows(data_dir, "export_files")
        if file["kind"] == "metadata"
    ]
    assert collect_sorted(
        stream_metadata_files(spark, data_dir, output_dir=tmp_path)
    ) == sorted(expected)
    for table, keys in zip(("accepted", "quarantined"), groups[1:]):
        assert (
            set(
                index_by_record(
                    spark.read.parquet(f"{tmp_path}/metadata_files/{table}")
                )
            )
            == keys
        )


def test_malformed_file_does_not_affect_other_files(spark):
    files = [
        (1, 'id,id,title\n1,2,"never closed\n3,4,"x"y"z\n'),
        (2, "id,title\n5,Fine\n"),
    ]
    parsed = deliveries.parse_csv_contents(
        create_df(spark, "file_id bigint, content string", files), ["id"]
    )
    assert (2, 1, "5") in collect_sorted(parsed)


def test_loaded_csv_files_match_input_schemas(spark, tmp_path):
    catalog_file = tmp_path / "catalog.csv"
    links_file = tmp_path / "links.csv"
    catalog_file.write_text(
        'title,id,vote_count,extra\n"A, ""b""\nc",1,5.0,x\nNA,2' + "," * 150_000
    )
    links_file.write_text("tmdbId,movieId\n12.0,1\n,2" + "," * 150_000)
    catalog = deliveries.read_catalog(spark, str(catalog_file))
    links = deliveries.read_links(spark, str(links_file))
    check_schema(catalog, "movies_metadata")
    check_schema(links, "links_small")
    films = catalog.select("row_order", "id", "title", "vote_count", "genres")
    assert collect_sorted(films) == [
        (0, "1", 'A, "b"\nc', 5, None),
        (1, "2", None, None, None),
    ]
    assert collect_sorted(links) == [(1, None, 12.0), (2, None, None)]


def test_parallel_csv_read_matches_sequential_read(spark, tmp_path):
    rng = random.Random(8)

    def generate_field() -> str:
        pieces = rng.choices(
            ["é", ",", '""', "\n", "\r\n", "\n\n", "b,a"], k=rng.randrange(5)
        )
        return rng.choice(["", "x", '5" tall', "\\", *[f'"{"".join(pieces)}"'] * 3])

    def generate_csv(header: str, n_records: int) -> str:
        lines = [
            ",".join(generate_field() for _ in range(rng.randrange(5)))
            for _ in range(n_records)
        ]
        lines.insert(n_records // 2, '"' + "longer than a range\n" * 30 + '",end')
        return "".join(
            line + rng.choice(["\n", "\r\n"]) for line in [header, *lines, header]
        )

    files = {
        "1.csv": "\N{BYTE ORDER MARK}" + generate_csv('"a",b', 150) + "no,line break",
        "2.csv": "",
        "3.csv": "a,b\n",
        "4.csv": "\n" * 200 + generate_csv('b,"two\nlines",a', 20),
        "5.csv.gz": generate_csv("a", 50),
    }
    expected = []
    for name, text in files.items():
        file_bytes = (
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        (tmp_path / name).write_bytes(file_bytes)
        lines = io.StringIO(
            text.removeprefix("\N{BYTE ORDER MARK}").lstrip("\n"), newline=""
        )
        expected += [
            (row.get("a") or None, row.get("b") or None)
            for row in csv.DictReader(lines)
        ]
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "173",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(spark, small_partition_conf):
        records = deliveries.read_csv_files(spark, str(tmp_path), ["a", "b"])
    assert collect_sorted(records) == [
        (n, *fields) for n, fields in enumerate(expected)
    ]


def test_large_file_is_split_and_unclosed_quote_raises(spark, tmp_path):
    (tmp_path / "large.csv").write_text("a\n" + '"two\nlines"\n' * 1000)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1603"}):
        starts_in_quotes = collect_sorted(
            CsvFiles(spark, str(tmp_path)).ranges.select("starts_inside")
        )
    assert len(starts_in_quotes) == 8 and set(starts_in_quotes) == {(True,), (False,)}
    (tmp_path / "open.csv").write_text('a\n"never closed\n2\n')
    with pytest.raises(ValueError, match="open.csv ends inside a quoted field"):
        CsvFiles(spark, str(tmp_path))


def test_read_links_returns_one_row_per_csv_record(spark, tmp_path):
    path = tmp_path / "links.csv"
    path.write_text('movieId,note,tmdbId\n1,"see\n2,3",4\nmovieId,note,tmdbId\n')
    assert collect_sorted(deliveries.read_links(spark, str(path))) == [
        (None, None, None),
        (1, None, 4.0),
    ]
    path.write_text("")
    assert collect_sorted(deliveries.read_links(spark, str(path))) == []


def test_file_with_cr_only_line_endings_is_rejected(spark, tmp_path):
    path = tmp_path / "links.csv"
    path.write_bytes(b'"a\rnote",movieId\r\nx\ry,1\r\n')
    assert collect_sorted(deliveries.read_links(spark, str(path))) == [(1, None, None)]
    path.write_bytes(b'"movieId","tmdbId"\r"1","2"\r')
    with pytest.raises(ValueError, match="links.csv end without a line feed"):
        deliveries.read_links(spark, str(path))


def test_audit_counts_data_padded_or_dropped_on_load(spark, tmp_path):
    ragged = '"b",z,z\r\n1,"2,\r\n3",4\r\n\r\n1\n1\n1,2,3,\n'
    contents = [ragged, "\N{BYTE ORDER MARK}a,b", "", None]
    expected = [(4, 2, 1, 1, ["a"], ["z"]), (0, 0, 0, 0, [], [])]
    files = create_df(spark, "file_id bigint, content string", enumerate(contents))
    audit = collect_sorted(deliveries.audit_csv_contents(files, ["b", "a"]))
    assert [row[1:] for row in audit] == expected + [(0, 0, 0, 0, ["a", "b"], [])] * 2
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes((content or "").encode())
    audit = collect_sorted(deliveries.audit_csv_files(spark, str(tmp_path), ["b", "a"]))
    assert [row[1:] for row in audit] == expected


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    create_df(spark, "movie_id string, imdb_id bigint", []).write.parquet(
        f"{tmp_path}/links_full.parquet"
    )
    with pytest.raises(
        SchemaError, match="movie_id should be bigint but is string; tmdb_id .* missing"
    ):
        read_table(spark, tmp_path, "links_full")


def test_temporary_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    stored = storage.materialize(spark.range(3))
    assert all(checkpoint_dir in file for file in stored.inputFiles())
    assert collect_sorted(stored) == [(0,), (1,), (2,)]


def test_write_if_absent_reuses_only_complete_tables(spark, tmp_path):
    path = f"{tmp_path}/table"
    Path(path).mkdir()
    Path(path, "part-0.parquet").write_text("made-up remains of a stopped write")
    assert storage.write_if_absent(spark, path, lambda: spark.range(2)).count() == 2
    assert storage.write_if_absent(spark, path, lambda: spark.range(5)).count() == 2


def test_temporary_tables_are_cleaned_up(spark, tmp_path):
    def get_table_dir(df) -> Path:
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    permanent_df = storage.write_table(spark.range(1), f"{tmp_path}/own")
    with storage.temporary_tables(spark) as keep:
        state = permanent_df
        for _ in range(3):
            state = storage.materialize(
                state.selectExpr("id + 1 AS id"), replacing=state
            )
        temp_dir = get_table_dir(state).parent
        assert list(temp_dir.iterdir()) == [get_table_dir(state)]
        result = keep(state)
    assert not temp_dir.exists()
    assert (collect_sorted(permanent_df), collect_sorted(result)) == ([(0,)], [(3,)])
