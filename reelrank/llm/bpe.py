"""Byte-level BPE encoding and decoding on padded matrices.

The distinct pieces in a batch are bucketed by length, one piece per matrix row. Each pass merges
the leftmost lowest-rank pair in every row, removes finished rows and compacts the rest.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.llm.batches import (
    to_list_array,
    concat_bytes,
    map_column,
    map_texts,
    sizes_to_offsets,
    get_value_lengths,
)
from reelrank.llm.pieces import split_pieces
from reelrank.llm.vocabulary import NO_RANK, Vocabulary

# Cost per row is quadratic in its width, so the rare longer pieces use an equivalent heap merge.
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, without a shuffle.

    Null or empty text produces an empty list. All rows are preserved, and any existing ``ids``
    column is replaced. Empty input returns an empty DataFrame.
    """
    return map_texts(
        docs,
        text_col,
        lambda texts: [encode_texts(texts, vocabulary)],
        "ids array<int>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes decoded from the token ids, without a shuffle.

    The value is null if the list is null or contains a null or unknown id. All rows are preserved,
    and any existing ``decoded`` column is replaced. Empty input returns an empty DataFrame.
    """
    return map_column(
        df, ids_col, lambda ids: [decode_ids(ids, vocabulary)], "decoded binary"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(texts, vocabulary)
        return [ids, decode_ids(ids, vocabulary)]

    return map_texts(
        docs, text_col, encode_and_decode, "ids array<int>, decoded binary"
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text in a batch as a list of token ids."""
    piece_offsets, pieces = split_pieces(texts)
    dict_encoded = pc.dictionary_encode(pieces)
    ids = _encode_pieces(dict_encoded.dictionary, vocabulary).take(dict_encoded.indices)
    return to_list_array(ids.offsets.to_numpy()[piece_offsets], ids.values)


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode each list of token ids in a batch to bytes."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= vocabulary.padding)
    )
    tokens = to_list_array(
        sizes_to_offsets(get_value_lengths(ids)), vocabulary.tokens.take(masked_ids)
    )
    return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)


def _encode_pieces(pieces: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    whole_tokens = (
        vocabulary.tokens if vocabulary.whole_pieces else vocabulary.tokens[:0]
    )
    exact_ids = pc.index_in(pieces, whole_tokens).fill_null(-1).to_numpy()
    buckets = np.where(
        exact_ids >= 0, -1, np.searchsorted(_BUCKET_WIDTHS, get_value_lengths(pieces))
    )
    exact_ids = exact_ids[buckets == -1]
    encoded_buckets = [to_list_array(np.arange(len(exact_ids) + 1), exact_ids)]
    for bucket, width in enumerate(_BUCKET_WIDTHS):
        encoded_buckets.append(
            _encode_bucket(pieces.filter(buckets == bucket), width, vocabulary)
        )
    long_pieces = pieces.filter(buckets == len(_BUCKET_WIDTHS)).to_pylist()
    encoded_buckets.append(
        pa.array(
            [_merge_with_heap(piece, vocabulary) for piece in long_pieces],
            encoded_buckets[0].type,
        )
    )
    inverse_order = np.empty(len(pieces), np.int64)
    inverse_order[np.argsort(buckets.astype(np.int8), kind="stable")] = np.arange(
        len(pieces)
    )
    return pa.concat_arrays(encoded_buckets).take(inverse_order)


def _encode_bucket(
    pieces: pa.BinaryArray, width: int, vocabulary: Vocabulary
) -> pa.ListArray:
    # The extra padding column is a sentinel after the last id and, by wraparound, before the first.
    ids = np.full((len(pieces), width + 1), vocabulary.padding, np.int32)
    is_byte = np.arange(width + 1) < get_value_lengths(pieces)[:, None]
    ids[is_byte] = vocabulary.byte_ids[concat_bytes(pieces)]
    merged = _apply_merges(ids, vocabulary)
    is_token = merged != vocabulary.padding
    return to_list_array(sizes_to_offsets(is_token.sum(axis=1)), merged[is_token])


def _apply_merges(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all BPE merges and return a matrix padded to the input shape."""
    result = np.full_like(ids, vocabulary.padding)
    original_rows = np.arange(len(ids))
    ranks = vocabulary.rank_of(ids, np.roll(ids, -1, axis=1))
    while len(ids):
        rows, width = np.arange(len(ids)), ids.shape[1]
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[rows, pos]
        can_merge = min_ranks != NO_RANK
        result[original_rows[~can_merge], :width] = ids[~can_merge]
        keep_mask = np.repeat(can_merge[:, None], width, axis=1)
        keep_mask[rows, pos + 1] = False
        ids = ids[keep_mask].reshape(-1, width - 1)
        ranks = ranks[keep_mask].reshape(-1, width - 1)
        original_rows = original_rows[can_merge]
        rows = rows[: len(ids)]
        pos = pos[can_merge]
        ids[rows, pos] = merged_ids = vocabulary.merged_ids[min_ranks[can_merge]]
        ranks[rows, pos - 1] = vocabulary.rank_of(ids[rows, pos - 1], merged_ids)
        ranks[rows, pos] = vocabulary.rank_of(merged_ids, ids[rows, pos + 1])
    return result


def _merge_with_heap(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """Encode one long piece using a linked list of tokens and a heap of ``(rank, position)``."""
    pad_id = vocabulary.padding
    initial_ids = np.append(vocabulary.byte_ids[np.frombuffer(piece, np.uint8)], pad_id)
    ids = initial_ids.tolist()
    ranks = vocabulary.rank_of(initial_ids, np.roll(initial_ids, -1)).tolist()
    prev_pos = list(range(-1, len(piece)))
    next_pos = list(range(1, len(ids) + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_RANK)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos], ranks[removed_pos] = (
            int(vocabulary.merged_ids[rank]),
            pad_id,
            NO_RANK,
        )
        next_pos[pos] = next_pos[removed_pos]
        prev_pos[next_pos[pos]] = pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            ranks[left] = vocabulary.rank_of_one(ids[left], ids[right])
            if ranks[left] != NO_RANK:
                heapq.heappush(heap, (ranks[left], left))
    return [token_id for token_id in ids if token_id != pad_id]
