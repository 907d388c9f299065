"""Language identification using hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a high-dimensional random vector of +1 and -1. A trigram vector *binds* its
letter vectors: each is rotated by its position, and the three are multiplied element-wise. Text
profiles and language prototypes *bundle* their trigrams by summing the vectors. Different trigrams
have nearly orthogonal vectors, so the cosine similarity of two bundles measures their overlap.

No alphabet or trigram table is stored. A letter's vector is a hash of its code point, so every
script is supported and prototype size does not depend on the training data.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import map_texts, sizes_to_offsets, iter_batch_slices
from reelrank.sources.storage import ship_package

UNDETERMINED = "und"

# Replaces each run of non-letters and marks the start and end of a text.
_WORD_BOUNDARY = ord(" ")
# Bits per code point when a trigram is packed into a single integer.
_CODE_POINT_BITS = 21
# Maximum number of bit vectors that can be summed without overflowing uint8.
_VECTOR_BATCH_SIZE = 255


@dataclass(frozen=True)
class LanguageModel:
    """The fitted ``languages`` in ascending order, with a unit-norm prototype for each."""

    languages: np.ndarray
    prototypes: np.ndarray

    def cosines(self, texts: pa.Array) -> np.ndarray:
        """Return each text's cosine similarity to each prototype, or 0 if it has no trigrams."""
        offsets, trigrams = extract_trigrams(texts)
        alphabet = Alphabet(trigrams, self.prototypes.shape[1])
        cosines = np.zeros((len(texts), len(self.languages)))
        for i, (start, end) in enumerate(pairwise(offsets.tolist())):
            profile = alphabet.bundle(
                *np.unique(trigrams[start:end], return_counts=True)
            )
            cosines[i] = self.prototypes @ _l2_normalize(profile)
        return cosines


class Alphabet:
    """Bit-packed vectors for the letters in the given trigrams, where a set bit represents -1."""

    def __init__(self, trigrams: np.ndarray, dimensions: int):
        code_points = np.unique(_unpack_code_points(pc.unique(trigrams).to_numpy()))
        self.dimensions = dimensions
        self.rows = np.zeros(code_points.max(initial=0) + 1, np.intp)
        self.rows[code_points] = np.arange(len(code_points))
        hashers = (
            hashlib.shake_128(code_point.to_bytes(4))
            for code_point in code_points.tolist()
        )
        letter_vectors = np.frombuffer(
            b"".join(hasher.digest(dimensions // 8) for hasher in hashers), np.uint8
        )
        self.rotated = [
            np.roll(letter_vectors.reshape(-1, dimensions // 8), shift, 1)
            for shift in (2, 1, 0)
        ]

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the vector for each trigram. XOR on the bits is equivalent to multiplying signs."""
        rows = self.rows[_unpack_code_points(trigrams)]
        first, second, third = (
            table.take(row, 0) for table, row in zip(self.rotated, rows)
        )
        return first ^ second ^ third

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum the vectors of distinct ``trigrams``, weighted by the square roots of their counts.

        The square root stops a frequent word or text from dominating. Weights are rounded so that
        sums are exact in any order and can be computed by counting bits, one weight bit at a time.
        """
        weights = np.rint(np.sqrt(counts)).astype(np.int64)
        total = np.full(self.dimensions, float(weights.sum()))
        for bit_index in range(int(weights.max(initial=0)).bit_length()):
            selected = trigrams[(weights >> bit_index) % 2 == 1]
            for start in range(0, len(selected), _VECTOR_BATCH_SIZE):
                bits = np.unpackbits(
                    self.bind(selected[start : start + _VECTOR_BATCH_SIZE]), axis=1
                )
                total -= 2.0 ** (bit_index + 1) * bits.sum(axis=0, dtype=np.uint8)
        return total


def fit_languages(
    docs: DataFrame,
    dimensions: int = 2048,
    max_languages: int = 2000,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Fit one prototype per language by bundling the trigrams of all labelled texts, untruncated.

    Counts are pre-aggregated before the shuffle and then partitioned by language and trigram, so no
    language becomes a hot key. Only the prototypes are collected to the driver. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Other
    columns are ignored. If there are no usable rows, the model has no languages.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")

    def bundle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            trigrams = batch["trigram"].to_numpy()
            partial_sum = Alphabet(trigrams, dimensions).bundle(
                trigrams, batch["n"].to_numpy()
            )
            yield _build_labelled_batch(
                language, axis=np.arange(dimensions), value=partial_sum
            )

    ship_package(docs.sparkSession)
    sums = (
        docs.select(F.col(language_col).cast("string"), F.make_valid_utf8(text_col))
        .toDF("language", "text")
        .dropna()
        .mapInArrow(
            _count_trigrams_by_language, "language string, trigram long, n long"
        )
        .groupBy("language", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(bundle_counts, "language string, axis long, value double")
        .groupBy("language", "axis")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * dimensions + 1)
        .toArrow()
    )
    if len(sums) > max_languages * dimensions:
        raise ValueError(f"{language_col} holds more than {max_languages} languages")
    sums = sums.sort_by([("language", "ascending"), ("axis", "ascending")])
    languages = np.array(sums["language"].unique().to_pylist(), str)
    prototypes = sums["value"].to_numpy().reshape(-1, dimensions)
    return LanguageModel(languages, _l2_normalize(prototypes))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the nearest prototype's ``language``, with ``language_score`` and ``language_margin``.

    The score is the cosine similarity and the margin is its difference from the second best, with
    negative similarities clipped to 0. Existing columns with these names are overwritten. All rows
    are kept and no shuffle is needed. The prediction depends only on the full text, so duplicate
    rows get the same result. Ties go to the first language in sort order.

    Texts that are null, empty or have no letters get ``und`` with a score of 0, as do all texts if
    the model has no languages. Empty input gives empty output.
    """

    def predict_batch(texts: pa.Array) -> list:
        labels = np.append(model.languages, UNDETERMINED)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Pad with two -inf sentinels in case the model has fewer than two languages.
        cosines = np.pad(
            model.cosines(texts), ((0, 0), (0, 2)), constant_values=-np.inf
        )
        second_best, best = np.sort(cosines, axis=1)[:, -2:].T.clip(0, 1) * has_letter
        return [
            labels[np.where(has_letter, cosines.argmax(axis=1), -1)],
            best,
            best - second_best,
        ]

    schema = "language string, language_score double, language_margin double"
    return map_texts(docs, text_col, predict_batch, schema)


def extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a flat array of packed trigrams of letters and word boundaries."""
    padded = "".join(f" {text} " for text in texts.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    symbols = np.zeros(code_points.max() + 1, np.int32)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    symbols[distinct_code_points] = list(
        map(_normalize_code_point, distinct_code_points.tolist())
    )
    symbols = symbols[code_points]
    starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 2)[:-1]
    keep_mask = symbols != _WORD_BOUNDARY
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[starts] = True
    text_indices = np.arange(len(texts)).repeat(np.add.reduceat(keep_mask, starts))
    symbols = symbols[keep_mask].astype(np.int64)
    trigrams = (
        symbols[:-2] << _CODE_POINT_BITS | symbols[1:-1]
    ) << _CODE_POINT_BITS | symbols[2:]
    within_text = text_indices[:-2] == text_indices[2:]
    return (
        text_indices[2:][within_text].searchsorted(np.arange(len(texts) + 1)),
        trigrams[within_text],
    )


@cache
def _normalize_code_point(code_point: int) -> int:
    """Lowercase a letter or combining mark, and map anything else to the word boundary."""
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_BOUNDARY
    )


def _unpack_code_points(trigrams: np.ndarray) -> np.ndarray:
    """Unpack the first, second and third code points of ``trigrams`` into three rows."""
    return (trigrams >> np.array([[2 * _CODE_POINT_BITS], [_CODE_POINT_BITS], [0]])) & (
        2**_CODE_POINT_BITS - 1
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)


def _count_trigrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(iter_batch_slices(batches, "text")):
        counts = pc.value_counts(extract_trigrams(batch["text"])[1])
        yield _build_labelled_batch(
            language, trigram=counts.field("values"), n=counts.field("counts")
        )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _build_labelled_batch(language: pa.Scalar, **columns) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return batch.add_column(0, "language", pa.repeat(language, len(batch)))
