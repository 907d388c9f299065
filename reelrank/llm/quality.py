"""Predict quality grades by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed features gives each text a score s. Increasing thresholds t
convert it to a distribution over the grades: P(grade >= k) = sigmoid(s - t[k]).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.llm.batches import map_texts
from reelrank.llm.training import (
    SampleLimits,
    optimize_with_adam,
    fit_on_sample,
    sigmoid,
)
from reelrank.llm.words import (
    SparseRows,
    TokenizedTexts,
    count_features,
    split_words,
    extract_terms_and_stems,
)

_HASH_BUCKETS = 1 << 17
# Word shapes collapse each lowercase, uppercase or digit run to one symbol: "Ab12!" becomes "Aa0!".
_WORD_SHAPE_SYMBOLS = {r"[\p{Ll}\p{Lo}\pM]+": "a", r"\p{Lu}+": "A", r"\pN+": "0"}
# Sentinel for a word that repeats the previous one. Real words never contain whitespace.
_REPEAT_MARKER = " "
_REG_PARAM = 3e-5


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ascending ``grades``, shared weights and thresholds between grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability P(grade >= k) for each text in a batch and each grade k."""
        scores = _compute_scores(text_features(texts), self.weights)
        lower_cutpoints = np.append(-np.inf, self.thresholds)[: len(self.grades)]
        return sigmoid(scores[:, None] - lower_cutpoints)


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> QualityModel:
    """Fit a quality model on a sample of the rated ``docs``, capped by ``limits``.

    Grades can be any numbers; only their order affects the fit. Null grades are ignored.
    """
    texts = docs.select(id_col, text_col)
    ratings = ratings.select(id_col, grade_col)
    return fit_on_sample(texts, ratings, text_features, fit_cumulative_link, limits)


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, text_col: str = "text"
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is P(grade >= ``min_grade``).

    Existing columns with those names are overwritten. All rows are preserved, without a shuffle.
    Scores depend only on the full text, so duplicate rows score the same. Empty input produces
    empty output.

    Texts that are null, are empty or have no letters or digits have no useful content, so they get
    the lowest grade and probability 0. A model fitted on no ratings returns a null expected grade
    and gives all other texts probability 1.
    """

    def score_batch(texts: pa.Array) -> list:
        has_words = pc.match_substring_regex(texts, r"[\pL\pN]").to_numpy(
            zero_copy_only=False
        )
        if not len(model.grades):
            return [pa.nulls(len(texts), pa.float64()), has_words.astype(float)]
        tail_probs = model.tails(texts)
        expected = np.where(
            has_words, tail_probs @ np.diff(model.grades, prepend=0), model.grades[0]
        )
        return [
            expected,
            has_words * tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0),
        ]

    return map_texts(
        docs, text_col, score_batch, "expected_grade double, tail_probability double"
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Return square-root relative frequencies of terms, stems, word shapes and repeats per text."""
    offsets, codes, distinct_words = split_words(texts)
    is_repeat = np.append(np.diff(codes, prepend=-1) == 0, False)
    is_repeat[offsets] = False
    distinct_words = pa.concat_arrays(
        [distinct_words, pa.array([_REPEAT_MARKER], distinct_words.type)]
    )
    shapes = distinct_words
    for pattern, symbol in _WORD_SHAPE_SYMBOLS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shape_features = np.arange(len(distinct_words)), pc.utf8_replace_slice(
        shapes, 0, 0, "shape "
    )
    counts = count_features(
        TokenizedTexts(
            offsets,
            np.where(is_repeat[:-1], len(distinct_words) - 1, codes),
            distinct_words,
        ),
        [shape_features, *extract_terms_and_stems(distinct_words)],
    )
    frequencies = counts.values / counts.per_entry(np.diff(offsets).astype(np.float32))
    return SparseRows(
        counts.offsets, counts.columns % _HASH_BUCKETS, np.sqrt(frequencies)
    )


def fit_cumulative_link(
    features: SparseRows, ratings: np.ndarray, steps: int = 800
) -> QualityModel:
    """Fit a cumulative link model by maximizing the L1-regularized likelihood of ``ratings``."""
    grades, labels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    weights = np.zeros(_HASH_BUCKETS, np.float32)
    if len(grades) < 2:
        return QualityModel(grades, weights, np.zeros(0))
    cumulative_probs = np.cumsum(counts)[:-1] / len(ratings)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = [
        weights,
        initial_thresholds[:1].copy(),
        np.log(np.diff(initial_thresholds)),
    ]

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        return compute_loss_gradients(features.take(batch), labels[batch], *parameters)

    optimize_with_adam(
        parameters, compute_gradients, len(ratings), steps, batch_size=128, rate=0.25
    )
    return QualityModel(grades, weights, _compute_thresholds(*parameters[1:]))


def compute_loss_gradients(
    features: SparseRows,
    labels: np.ndarray,
    weights: np.ndarray,
    first_threshold: np.ndarray,
    log_gaps: np.ndarray,
) -> list[np.ndarray]:
    """Compute the gradients of the regularized mean negative log-likelihood.

    Gradients are with respect to ``weights``, ``first_threshold`` and ``log_gaps``, in that order.
    """
    scores = _compute_scores(features, weights)
    cutpoints = np.concatenate(
        [[-np.inf], _compute_thresholds(first_threshold, log_gaps), [np.inf]]
    )
    p_lower = sigmoid(cutpoints[labels] - scores)
    p_higher = sigmoid(scores - cutpoints[labels + 1])
    gap_term = 1 / np.expm1(np.minimum(cutpoints[labels + 1] - cutpoints[labels], 50))
    cutpoint_grads = np.bincount(labels, p_lower + gap_term, len(cutpoints))
    cutpoint_grads -= np.bincount(labels + 1, p_higher + gap_term, len(cutpoints))
    grad_suffix_sums = np.cumsum(cutpoint_grads[-2:0:-1])[::-1] / len(labels)
    entry_grads = (
        features.per_entry((p_higher - p_lower) / len(labels)) * features.values
    )
    weight_grads = np.bincount(features.columns, entry_grads, len(weights)).astype(
        weights.dtype
    )
    weight_grads += _REG_PARAM * np.sign(weights)
    return [weight_grads, grad_suffix_sums[:1], grad_suffix_sums[1:] * np.exp(log_gaps)]


def _compute_thresholds(
    first_threshold: np.ndarray, log_gaps: np.ndarray
) -> np.ndarray:
    """Compute thresholds from the first one and the log gaps, which guarantees ascending order."""
    return np.cumsum(np.append(first_threshold, np.exp(log_gaps)))


def _compute_scores(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    return features.row_sums(
        weights[features.columns] * features.values.astype(np.float64)
    )
