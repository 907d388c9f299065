"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a weight and a latent vector, and each pair of terms in a text contributes the dot
product of their vectors. This lets the model learn that an insult combined with the name of a group
is more toxic than either alone.

No term is dropped: feature hashing maps each one to a row of a fixed-size table, even if it was not
seen in training. Terms that are informative on their own get dedicated rows instead, because long
texts would otherwise hit the rows of insults through hash collisions.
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
    count_features,
    split_words,
    extract_terms_and_stems,
)

_SHARED_HASH_BUCKETS = 1 << 15
# A term is informative if it occurs in at least this many texts and a G-test finds its association
# with the label significant at p < 0.001.
_TELLING_TEXTS, _TELLING_G = 3, 10.8
# Term frequency saturates, approaching this multiple of the value of a single occurrence.
_FULL_STRENGTH = 2.5
# Both penalties scale with the norm rather than its square, favouring a few strong terms over many
# weak ones. The factor penalty is smoothed below the knee; otherwise no vector could start to grow.
_WEIGHT_PENALTY = 2e-4
_FACTOR_PENALTY = 1e-3
_KNEE = 0.5
_DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with shared hash buckets, then one row per hash in ``telling``."""

    telling: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in a batch is toxic."""
        return sigmoid(
            self.logits(self.inputs(term_counts(texts)))[0].astype(np.float64)
        )

    def inputs(self, counts: SparseRows) -> SparseRows:
        """Map each text's term counts to model row indices and feature values.

        Informative terms use saturated term frequency, regardless of text length. The other terms
        are scaled to unit L2 norm, so long texts accumulate no more noise than short ones.
        """
        term_indices = (
            pc.index_in(counts.columns, pa.array(self.telling)).fill_null(-1).to_numpy()
        )
        is_informative = term_indices >= 0
        row_indices = np.where(
            is_informative,
            _SHARED_HASH_BUCKETS + term_indices,
            counts.columns % _SHARED_HASH_BUCKETS,
        )
        n_other_terms = counts.row_sums((~is_informative).astype(np.float32))
        normalized_values = counts.per_entry(1 / np.sqrt(np.maximum(n_other_terms, 1)))
        saturated_tf = (
            _FULL_STRENGTH * counts.values / (counts.values + _FULL_STRENGTH - 1)
        )
        return SparseRows(
            counts.offsets,
            row_indices,
            np.where(is_informative, saturated_tf, normalized_values),
        )

    def logits(self, inputs: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text logits, per-entry scaled latent vectors and their per-text sums."""
        vectors = self.factors[inputs.columns] * inputs.values[:, None]
        sums = inputs.row_sums(vectors)
        # The sum of pairwise products is (square of the sum - sum of the squares) / 2.
        unary_terms = (
            self.weights[inputs.columns] * inputs.values
            - _compute_squared_norms(vectors) / 2
        )
        return (
            self.bias + inputs.row_sums(unary_terms) + _compute_squared_norms(sums) / 2,
            vectors,
            sums,
        )

    def gradients(self, inputs: SparseRows, is_toxic: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the regularised mean log loss for the weights, factors and bias."""
        logits, vectors, sums = self.logits(inputs)
        errors = (sigmoid(logits) - is_toxic) / len(is_toxic)
        weight_grads = inputs.per_entry(errors) * inputs.values
        factor_grads = (inputs.per_entry(sums) - vectors) * weight_grads[:, None]
        entry_grads = (weight_grads, *factor_grads.T)
        row_grads = [
            np.bincount(inputs.columns, grad, len(self.weights)) for grad in entry_grads
        ]
        row_grads = np.array(row_grads, self.weights.dtype).T
        smoothed_norms = np.sqrt(_compute_squared_norms(self.factors) + _KNEE**2)[
            :, None
        ]
        return [
            row_grads[:, 0] + _WEIGHT_PENALTY * np.sign(self.weights),
            row_grads[:, 1:] + _FACTOR_PENALTY * self.factors / smoothed_norms,
            errors.sum(keepdims=True),
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_factors: int = 8,
    limits: SampleLimits = SampleLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on a sample of the labelled ``docs``, capped by ``limits``.

    Labels above 0 mean toxic, and null labels are ignored. Without labels every text scores 0.5.
    """

    def fit(counts: SparseRows, label_values: np.ndarray) -> ToxicityModel:
        return fit_factorization_machine(counts, label_values > 0, n_factors)

    texts = docs.select(id_col, text_col)
    labels = labels.select(id_col, label_col)
    return fit_on_sample(texts, labels, term_counts, fit, limits)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace a ``toxicity`` column with scores from 0 to 1, without a shuffle.

    The score depends only on the full text, so duplicate rows are preserved and get the same score.
    Null or empty text is scored from the model's bias alone. Empty input produces empty output.
    """
    return map_texts(
        docs, text_col, lambda texts: [model.probabilities(texts)], "toxicity double"
    )


def term_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed terms and stems in each text of a batch."""
    words = split_words(texts)
    return count_features(words, list(extract_terms_and_stems(words.distinct)))


def fit_factorization_machine(
    counts: SparseRows, is_toxic: np.ndarray, n_factors: int, steps: int = 600
) -> ToxicityModel:
    """Fit a factorization machine by minimising the regularised log loss."""
    informative_terms = _select_informative_terms(counts, is_toxic)
    rng = np.random.default_rng(0)
    n_rows = _SHARED_HASH_BUCKETS + len(informative_terms)
    # Factors need random initialisation. Skip it without training data, as the noise would remain.
    init_std = 0.01 if counts.n_rows else 0
    model = ToxicityModel(
        telling=informative_terms,
        weights=np.zeros(n_rows, np.float32),
        factors=rng.normal(0, init_std, (n_rows, n_factors)).astype(np.float32),
        bias=np.log([(is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)], dtype=np.float32),
    )

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        inputs = model.inputs(counts.take(batch))
        # Term dropout teaches the model that any one of several insults in a text is sufficient.
        inputs = inputs.where(rng.random(len(inputs.values), np.float32) >= _DROPOUT)
        return model.gradients(inputs, is_toxic[batch])

    parameters = [model.weights, model.factors, model.bias]
    optimize_with_adam(
        parameters, compute_gradients, counts.n_rows, steps, batch_size=128, rate=0.1
    )
    return model


def _select_informative_terms(counts: SparseRows, is_toxic: np.ndarray) -> np.ndarray:
    terms, doc_freq = np.unique(counts.columns, return_counts=True)
    toxic_term_indices = np.searchsorted(
        terms, np.sort(counts.columns[counts.per_entry(is_toxic)])
    )
    toxic_doc_freq = np.bincount(toxic_term_indices, minlength=len(terms))
    n_docs, n_toxic = len(is_toxic), is_toxic.sum()

    def log_likelihood(successes, trials):
        failures = trials - successes
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(trials, 1))
            for n in (successes, failures)
        )

    alt_log_likelihood = log_likelihood(toxic_doc_freq, doc_freq)
    alt_log_likelihood += log_likelihood(n_toxic - toxic_doc_freq, n_docs - doc_freq)
    g_statistics = 2 * (alt_log_likelihood - log_likelihood(n_toxic, n_docs))
    return terms[(g_statistics >= _TELLING_G) & (doc_freq >= _TELLING_TEXTS)]


def _compute_squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
