"""Segmented inverted index in which each task indexes its own partition without a shuffle.

Each term's posting list is split across segments, so neither very common terms nor heavily
duplicated documents produce oversized rows or skewed groups.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    to_binary_array,
    to_list_array,
    concat_bytes,
    sizes_to_offsets,
    get_value_lengths,
    iter_batch_slices,
)
from reelrank.llm.words import TokenizedTexts, split_words
from reelrank.sources.storage import materialize, ship_package, write_table

# Sentinel term for the row that lists all documents in a segment. Real terms are never empty.
ALL_DOCS_TERM = ""

# All non-alphanumeric ASCII characters are delimiters, and only A-Z are lowercased.
_DELIMITER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _DELIMITER_BYTES + string.ascii_uppercase.encode(),
    b" " * len(_DELIMITER_BYTES) + string.ascii_lowercase.encode(),
)


@dataclass(frozen=True, eq=False)
class LexicalIndex:
    """Posting lists stored as a table of ``(segment, term, n_docs, docs, counts, ids)``.

    Documents are numbered in id order within each segment. In a term's row, ``docs`` holds the
    numbers of the documents containing it and ``counts`` holds its term frequencies. The
    :data:`ALL_DOCS_TERM` row holds all the segment's ``ids``, with document lengths in ``counts``.
    """

    lists: DataFrame
    id_col: str = "doc_id"

    @classmethod
    def load(cls, spark: SparkSession, path: str, id_col: str = "doc_id") -> Self:
        """Read an index that :func:`build_index` wrote to ``path``."""
        return cls(spark.read.parquet(path), id_col)

    @cached_property
    def size(self) -> Row:
        """The number of indexed documents (``docs``) and total term occurrences (``terms``)."""
        total_length = F.aggregate(
            "counts", F.lit(0).cast("long"), lambda acc, count: acc + count
        )
        segment_docs = self.lists.filter(F.col("term") == ALL_DOCS_TERM)
        return (
            segment_docs.agg(F.sum("n_docs"), F.sum(total_length))
            .toDF("docs", "terms")
            .fillna(0)
            .first()
        )


def build_index(
    docs: DataFrame,
    path: str | None = None,
    segment_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LexicalIndex:
    """Build a full-text inverted index and write it to ``path`` or to a scratch table.

    A segment is flushed once it reaches ``segment_bytes`` of text; longer texts are never split.
    Every row is a document, even with a null or duplicate id. Texts that are null, empty or have no
    terms are skipped. Other columns are ignored, and empty input gives an empty index.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            _iter_segments(batches, segment_bytes), first_segment_id
        ):
            yield from _build_posting_lists(segment_id, batch.sort_by("id"))

    texts = docs.select(id_col, F.make_valid_utf8(text_col)).toDF("id", "text")
    schema = (
        "segment long, term string, n_docs long, docs array<int>, counts array<int>, "
        f"ids array<{texts.schema['id'].dataType.simpleString()}>"
    )
    ship_package(docs.sparkSession)
    posting_lists = texts.dropna(subset="text").mapInArrow(index_partition, schema)
    return LexicalIndex(
        write_table(posting_lists, path) if path else materialize(posting_lists), id_col
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    normalized = np.frombuffer(
        concat_bytes(texts).tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    return split_words(
        to_binary_array(sizes_to_offsets(get_value_lengths(texts)), normalized).view(
            pa.string()
        )
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in iter_batch_slices(batches, "text"):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_posting_lists(
    segment_id: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the :data:`ALL_DOCS_TERM` row and the posting lists for one segment."""
    tokens = split_terms(batch["text"])
    lengths = np.diff(tokens.offsets)
    ids = batch["id"].filter(lengths > 0)
    lengths = lengths[lengths > 0]
    doc_numbers = np.arange(len(ids))
    postings = tokens.codes.astype(np.int64) << 32 | doc_numbers.repeat(lengths)
    postings, counts = np.unique(postings, return_counts=True)
    starts = np.flatnonzero(np.diff(postings >> 32, prepend=-1))

    def build_batch(terms, offsets, docs, counts, ids) -> pa.RecordBatch:
        columns = {
            "segment": np.full(len(terms), segment_id),
            "term": terms,
            "n_docs": np.diff(offsets),
            "docs": to_list_array(offsets, docs.astype(np.int32)),
            "counts": to_list_array(offsets, counts.astype(np.int32)),
            "ids": to_list_array(np.minimum(offsets, len(ids)), ids),
        }
        return pa.record_batch(columns)

    if len(ids):
        yield build_batch(
            pa.array([ALL_DOCS_TERM]),
            np.array([0, len(ids)]),
            doc_numbers,
            lengths,
            ids,
        )
        terms = pc.take(tokens.distinct, postings[starts] >> 32)
        yield build_batch(
            terms, np.append(starts, len(postings)), postings, counts, ids[:0]
        )
