"""End-to-end corpus job tests, using reference SQL where possible and held-out labels otherwise."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelrank.llm import jobs, jobs_sql
from tests.helpers import assert_same_table
from tests.llm.test_bpe import make_tiktoken_encoding, load_ranks

TABLES = ("documents", "labels", "embeddings", "pages", "benchmark")


@pytest.fixture(scope="module")
def tables(data_root) -> dict[str, pa.Table]:
    """Load the sf0.01 tables and duplicate some embeddings and pages under new IDs."""
    folder = data_root / "sf0.01"
    loaded = {name: pq.read_table(folder / f"{name}.parquet") for name in TABLES}
    for name in ("embeddings", "pages"):
        duplicates = loaded[name].take([0, 0, 1, 2])
        duplicates = duplicates.set_column(
            0, duplicates.field(0), pa.array([9000, 9001, -1, 9002])
        )
        loaded[name] = pa.concat_tables([loaded[name], duplicates])
    return loaded


@pytest.fixture(scope="module")
def corpus_dir(tables, tmp_path_factory) -> str:
    return write(tables, tmp_path_factory.mktemp("corpus"))


def write(tables: dict[str, pa.Table], folder: Path) -> str:
    for name, rows in tables.items():
        pq.write_table(rows, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "embedding_duplicates",
        "archive_pages",
        "near_duplicate_documents",
        "boilerplate_free_texts",
        "benchmark_matches",
    ],
)
def test_job_matches_reference_sql(spark, tables, corpus_dir, name, for_this_name):
    def check_job(job: str) -> None:
        with duckdb.connect() as connection:
            for table_name, rows in tables.items():
                connection.register(table_name, rows)
            expected = pa.table(connection.sql(getattr(jobs_sql, job.upper())))
        assert_same_table(getattr(jobs, job)(spark, corpus_dir).toArrow(), expected)

    for_this_name(check_job)


@pytest.mark.parametrize(
    ("job", "decision", "label"),
    [
        (jobs.toxicity_scores, "predicted", "toxic"),
        (jobs.quality_grades, "kept", "quality"),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tables, corpus_dir, tmp_path, job, decision, label
):
    result = job(spark, corpus_dir).toArrow()
    assert result.num_rows == tables["documents"].num_rows
    labeled = tables["labels"].join(result, "doc_id")
    held_out = labeled.filter(labeled["held_out"])
    true_labels = held_out[label].to_numpy()
    n_errors = np.sum(held_out[decision].to_numpy() != true_labels)
    assert n_errors <= 0.5 * min(true_labels.sum(), (1 - true_labels).sum())

    flip_mask = labeled["held_out"].cast(pa.int32())
    flipped = {
        name: pc.bit_wise_xor(labeled[name], flip_mask) for name in ("quality", "toxic")
    }
    corrupted_tables = tables | {
        "labels": pa.table({"doc_id": labeled["doc_id"]} | flipped)
    }
    assert_same_table(job(spark, write(corrupted_tables, tmp_path)).toArrow(), result)


def test_predicts_held_out_languages_without_leakage(
    spark, tables, corpus_dir, tmp_path
):
    result = jobs.document_languages(spark, corpus_dir).toArrow()
    rows = tables["documents"].join(result, "doc_id")
    folds = [
        zlib.crc32(str(doc_id).encode()) % 4 for doc_id in rows["doc_id"].to_pylist()
    ]
    assert rows["held_out"].to_pylist() == [fold == 2 for fold in folds]
    held_out = rows.filter(rows["held_out"])
    assert np.mean(pc.equal(held_out["lang"], held_out["lang_pred"]).to_numpy()) > 0.98

    corrupted_labels = pc.if_else(rows["held_out"], "xx", rows["lang"])
    documents = rows.select(["doc_id", "text"]).append_column("lang", corrupted_labels)
    rerun_result = jobs.document_languages(
        spark, write({"documents": documents}, tmp_path)
    )
    assert_same_table(rerun_result.toArrow(), result)


def test_token_ids_match_tiktoken_and_round_trip(spark, tables, corpus_dir):
    rows = (
        jobs.token_round_trip(spark, corpus_dir)
        .toArrow()
        .join(tables["documents"], "doc_id")
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in rows["text"].to_pylist()
    ]
    assert rows["decoded_sha256"].to_pylist() == digests
    encoded = make_tiktoken_encoding(load_ranks()).encode_ordinary_batch(
        rows["text"].to_pylist()
    )
    serialized = (",".join(map(str, ids)).encode() for ids in encoded)
    assert rows["ids_sha256"].to_pylist() == [
        hashlib.sha256(ids).hexdigest() for ids in serialized
    ]
    assert rows["n_tokens"].to_pylist() == list(map(len, encoded))


def test_secret_report_counts_and_digest_match_spans(
    spark, tables, corpus_dir, tmp_path, monkeypatch
):
    rows = jobs.secret_report(spark, corpus_dir, model_dir=str(tmp_path)).collect()
    monkeypatch.delattr(jobs, "fit_scanner")
    assert (
        jobs.secret_report(spark, corpus_dir, model_dir=str(tmp_path)).collect() == rows
    )
    assert len(rows) == tables["documents"].num_rows and any(
        row.n_assign for row in rows
    )
    for row in rows:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert len(base_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )


def test_packed_sequences_are_full_and_match_reference_tokenizer(
    spark, tables, corpus_dir
):
    layout = jobs.packing_layout(spark, corpus_dir).toArrow()
    lengths = np.bincount(layout["sequence_id"].to_numpy(), layout["length"].to_numpy())
    assert (lengths[:-1] == 2048).all() and 0 < lengths[-1] <= 2048
    assert (
        lengths.sum()
        == pc.sum(layout.filter(pc.field("start") == 0)["doc_tokens"]).as_py()
    )
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.PACKING_VOCABULARY}"
    )
    tokens_by_doc = {
        doc["doc_id"]: tokenizer.encode(doc["text"], add_special_tokens=False).ids + [1]
        for doc in tables["documents"].to_pylist()
    }
    for chunk in layout.to_pylist():
        tokens = np.array(tokens_by_doc[chunk["doc_id"]], "<u4")
        assert chunk["doc_tokens"] == len(tokens)
        assert chunk["ids_crc32"] == zlib.crc32(
            tokens[chunk["start"] :][: chunk["length"]]
        )
