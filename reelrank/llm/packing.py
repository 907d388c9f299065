"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are projected into a low-dimensional space. Documents are sorted
along a Hilbert curve in that space, and their concatenated tokens are split into sequences.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    to_binary_array,
    to_list_array,
    concat_bytes,
    map_column,
    map_texts,
    sizes_to_offsets,
    get_value_lengths,
)
from reelrank.llm.bpe import encode_texts
from reelrank.llm.projection import Projection, fit_principal_axes
from reelrank.llm.vocabulary import Vocabulary
from reelrank.operators.arrays import flat
from reelrank.operators.ranking import with_running_total
from reelrank.sources.storage import materialize

_HASH_BUCKETS = 512
# Number of random projections stored per vector until the principal axes are fitted.
_SKETCH_WIDTH = 32
_KEY_BITS = 60
_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk in each sequence.

    The columns are ``id_col``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (zero-based, in curve order), ``offset`` (in the sequence) and
    ``ids`` (little-endian unsigned 32-bit). Every sequence except the last is full.

    ``end_id`` is appended to every document and is the only token of a null or empty text. Long
    documents span multiple sequences. Rows with null or duplicate ids are packed normally, and ties
    on the Hilbert key are broken by id. Other columns are ignored. Empty input produces empty
    output.
    """
    id_type = np.min_scalar_type(max(vocabulary.padding, end_id)).newbyteorder("<")
    tokenized = map_texts(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        "text",
        partial(_tokenize, vocabulary=vocabulary, end_id=end_id, id_type=id_type),
        "doc_tokens long, sketch array<float>, ids binary",
    )
    # Materialize to tokenize once. Sort only the narrow columns so token ids are shuffled once.
    materialized = materialize(
        tokenized.drop("text").withColumn("row", F.monotonically_increasing_id()),
        compression="zstd",
    )
    token_offsets = _assign_token_offsets(materialized.drop("ids"), dimensions)
    docs_with_offsets = token_offsets.join(materialized.select("row", "ids"), "row")
    chunks = _split_at_sequence_boundaries(
        docs_with_offsets, sequence_length, id_type.itemsize
    )
    upcast_chunks = map_column(
        chunks, "ids", partial(_upcast_token_ids, id_type=id_type), "ids binary"
    )
    return upcast_chunks.withColumnRenamed("id", id_col)


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Build ``(sequence_id, n_tokens, boundaries, ids)`` from the output of :func:`pack_documents`.

    ``boundaries`` holds the start offset of each chunk, for attention masks. A short sequence is
    padded to ``sequence_length``, unless its length is a power of two and it can be batched as is.
    """
    n_tokens = F.col("n_tokens")
    pad_length = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(
        sequence_length - n_tokens
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
        F.concat(concatenated_ids, padding).alias("ids"),
    )


def compute_hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level & 1).astype(bool)
            swap_bits = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_bits)
            axis ^= swap_bits
    # The interleaved bits are now the Gray code of the key.
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _tokenize(
    texts: pa.Array, vocabulary: Vocabulary, end_id: int, id_type: np.dtype
) -> list:
    encoded = encode_texts(texts, vocabulary)
    ids = flat(encoded)
    doc_lengths = get_value_lengths(encoded)
    terminated_ids = np.insert(
        ids.astype(id_type), sizes_to_offsets(doc_lengths)[1:], end_id
    )
    sketches = _compute_sketches(ids, doc_lengths, vocabulary.padding)
    return [
        doc_lengths + 1,
        to_list_array(np.arange(len(texts) + 1) * _SKETCH_WIDTH, sketches.ravel()),
        to_binary_array(sizes_to_offsets(doc_lengths + 1), terminated_ids),
    ]


def _compute_sketches(
    ids: np.ndarray, doc_lengths: np.ndarray, n_ids: int
) -> np.ndarray:
    """Randomly project each document's unit vector of square-root-scaled hashed token counts."""
    token_buckets, projection_matrix = _build_sketch_params(n_ids)
    flat_indices = (
        np.repeat(np.arange(len(doc_lengths)) * _HASH_BUCKETS, doc_lengths)
        + token_buckets[ids]
    )
    counts = np.bincount(
        flat_indices, minlength=len(doc_lengths) * _HASH_BUCKETS
    ).reshape(len(doc_lengths), -1)
    return (
        np.sqrt(counts / np.maximum(doc_lengths, 1)[:, None]) @ projection_matrix
    ).astype(np.float32)


@cache
def _build_sketch_params(n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    token_buckets = rng.integers(_HASH_BUCKETS, size=n_ids, dtype=np.int16)
    return token_buckets, rng.standard_normal((_HASH_BUCKETS, _SKETCH_WIDTH))


def _assign_token_offsets(documents: DataFrame, dimensions: int) -> DataFrame:
    """Add ``first``, each document's global token offset in Hilbert curve order."""
    if not 1 <= dimensions <= _SKETCH_WIDTH:
        raise ValueError(f"dimensions must be between 1 and {_SKETCH_WIDTH}")
    projection = fit_principal_axes(
        documents.select("sketch"), _sketches_to_matrix, _SKETCH_WIDTH, dimensions
    )
    keyed = map_column(
        documents,
        "sketch",
        partial(_compute_sort_keys, projection=projection),
        "key long",
    )
    # Sorting by row as well spreads large groups of duplicates across range partitions.
    return with_running_total(
        keyed.drop("sketch"), ["key", "id", "row"], F.col("doc_tokens"), "first"
    )


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return flat(sketches).reshape(-1, _SKETCH_WIDTH)


def _compute_sort_keys(sketches: pa.Array, projection: Projection) -> list[np.ndarray]:
    z_scores = projection(_sketches_to_matrix(sketches)) / np.maximum(
        projection.deviations, 1e-6
    )
    # Approximate the normal CDF so that grid cells are roughly equally populated.
    quantiles = (1 + np.tanh(0.85 * z_scores)) / 2
    bits = min(_KEY_BITS // z_scores.shape[1], 30)
    return [compute_hilbert_keys((quantiles * (2**bits - 1)).astype(np.int64), bits)]


def _split_at_sequence_boundaries(
    docs_with_offsets: DataFrame, sequence_length: int, id_bytes: int
) -> DataFrame:
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("doc_tokens")
    sequence_ids = F.sequence(
        F.expr(f"first div {sequence_length}"),
        F.expr(f"(first + doc_tokens - 1) div {sequence_length}"),
    )
    sequence_start = F.col("sequence_id") * sequence_length
    start = F.greatest(doc_start, sequence_start) - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - doc_start - start
    ids = F.substring(
        "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    return docs_with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (doc_start + start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )


def _upcast_token_ids(ids: pa.Array, id_type: np.dtype) -> list[pa.Array]:
    offsets = sizes_to_offsets(get_value_lengths(ids) // id_type.itemsize)
    return [
        to_binary_array(
            offsets, concat_bytes(ids).view(id_type).astype(f"<u{_ID_BYTES}")
        )
    ]
