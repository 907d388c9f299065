"""Shingling and feature hashing for batches of texts. Each distinct word is processed once."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelrank.llm.batches import to_list_array, sizes_to_offsets, get_value_lengths
from reelrank.operators.arrays import ranges

# Term prefixes approximate stemming in any language that inflects with suffixes.
_STEM_LENGTHS = (4, 5)
# Odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return _offsets_to_row_indices(self.offsets)


class SparseRows(NamedTuple):
    """A CSR sparse matrix: row ``i`` has the entries from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def n_rows(self) -> int:
        """The number of rows, including empty ones."""
        return len(self.offsets) - 1

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each of ``row_values`` once per entry in the corresponding row."""
        return np.repeat(row_values, np.diff(self.offsets), axis=0)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row."""
        sums = np.zeros((self.n_rows, *entry_values.shape[1:]), entry_values.dtype)
        is_nonempty = np.diff(self.offsets) > 0
        sums[is_nonempty] = np.add.reduceat(
            entry_values, self.offsets[:-1][is_nonempty]
        )
        return sums

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return a matrix of the rows at ``row_indices``."""
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        entries = ranges(starts, sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.columns[entries], self.values[entries]
        )

    def where(self, wanted: np.ndarray) -> "SparseRows":
        """Filter entries by the boolean mask ``wanted``, preserving all rows."""
        offsets = sizes_to_offsets(wanted)[self.offsets]
        return SparseRows(offsets, self.columns[wanted], self.values[wanted])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = get_value_lengths(words) > 0
    encoded = pc.dictionary_encode(words)
    offsets = sizes_to_offsets(is_word)[sizes_to_offsets(get_value_lengths(parts))]
    return TokenizedTexts(
        offsets, encoded.indices.to_numpy()[is_word], encoded.dictionary
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = pc.dictionary_encode(strings.cast(pa.binary()))
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = len(words.codes)
    text_indices = words.owners
    hashes = np.append(
        hash_strings(words.distinct)[words.codes], np.zeros(width, np.uint64)
    )
    words_remaining = words.offsets[1:][text_indices] - np.arange(n_words)
    shingles = np.zeros(n_words, np.uint64)
    for offset in range(width):
        shingles += hashes[offset : offset + n_words] * (words_remaining > offset)
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    is_start = (
        words_remaining >= np.minimum(np.diff(words.offsets), width)[text_indices]
    )
    return _deduplicate_lists(
        sizes_to_offsets(is_start)[words.offsets], shingles[is_start].view(np.int64)
    )


def extract_terms_and_stems(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(word_indices, terms)`` for lowercased alphanumeric terms, then for their stems."""
    parts = pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pN\pM]+")
    is_term = get_value_lengths(parts.flatten()) > 0
    word_indices = _offsets_to_row_indices(sizes_to_offsets(get_value_lengths(parts)))[
        is_term
    ]
    terms = parts.flatten().filter(is_term)
    yield word_indices, terms
    lengths = pc.utf8_length(terms).to_numpy()
    for stem_length in _STEM_LENGTHS:
        is_longer = lengths > stem_length
        yield word_indices[is_longer], pc.utf8_replace_slice(
            terms.filter(is_longer), stem_length, 2**31 - 1, "-"
        )


def count_features(
    words: TokenizedTexts, features: Sequence[tuple[np.ndarray, pa.Array]]
) -> SparseRows:
    """Count feature occurrences per text, identifying each feature by a 32-bit hash.

    ``features`` pairs indices into ``words.distinct`` with the feature names for those words.
    """
    word_indices = np.concatenate([indices for indices, _ in features])
    hashes = np.concatenate(
        [hash_strings(names).astype(np.uint32) for _, names in features]
    )
    features_per_word = np.bincount(word_indices, minlength=len(words.distinct))
    hashes_by_word = to_list_array(
        sizes_to_offsets(features_per_word),
        hashes[np.argsort(word_indices, kind="stable")],
    )
    feature_hashes = hashes_by_word.take(words.codes).flatten().to_numpy()
    text_indices = np.repeat(words.owners, features_per_word[words.codes])
    packed_keys, counts = np.unique(
        text_indices << 32 | feature_hashes, return_counts=True
    )
    offsets = np.searchsorted(packed_keys, np.arange(len(words.offsets)) << 32)
    return SparseRows(offsets, packed_keys.astype(np.int32), counts.astype(np.float32))


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _deduplicate_lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return to_list_array(sizes_to_offsets(is_new)[offsets], values[is_new[:-1]])
