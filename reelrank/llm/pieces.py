r"""Pre-tokenize texts into the pieces within which byte-level BPE applies merges.

Boundaries are computed per batch from character classes and match the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.batches import to_binary_array, concat_bytes, sizes_to_offsets

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Arrow treats these four separators as whitespace, but Unicode's White_Space property does not.
_SEPARATORS = slice(0x1C, 0x20)
# English contraction suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the start offset of each text's pieces, and the bytes of all pieces in order."""
    data = concat_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = _find_class_boundaries(code_points, is_text_boundary)
    _join_contractions(code_points, is_text_boundary, is_split)
    splits = np.flatnonzero(is_split)
    return np.searchsorted(splits, text_offsets), to_binary_array(
        _find_char_offsets(data)[splits], data
    )


def _find_char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 ``data``, followed by the end offset."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _find_class_boundaries(
    code_points: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Mark a split wherever the character class changes.

    Unless it ends the text, a whitespace run is also split before its last character. If that
    character is a plain space, it becomes the prefix of the next piece.
    """
    classes = _build_char_class_table().take(code_points)
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(
        (classes == _SPACE) & is_split[1:] & ~is_text_boundary[1:]
    )
    is_split[last_spaces] = True
    is_split[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    return is_split


def _join_contractions(
    code_points: np.ndarray, is_text_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its class. Surrogates never occur in text and are read as U+FFFD."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = to_binary_array(_find_char_offsets(data), data).cast(pa.string())
    predicates = pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    classes = np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(np.uint8)
    classes[_SEPARATORS] = _OTHER
    return classes
