"""A small character-level convolutional network that scores a string in its context."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.llm.training import optimize_with_adam, sigmoid

BEFORE, VALUE, AFTER = 24, 48, 12

# Pooled separately: the far and near halves of the left context, the value, and the right context.
_POOLING_REGIONS = [
    slice(*bounds)
    for bounds in pairwise([0, BEFORE // 2, BEFORE, BEFORE + VALUE, None])
]
_KERNEL = 5
_EMBEDDING = 10
_FILTERS = 32
_HIDDEN = 32
# Id 0 is padding, and all non-ASCII characters map to the last id.
_VOCAB_SIZE = 128
_CHAR_FEATURES = np.array(
    [
        [
            c.islower(),
            c.isupper(),
            c.isdigit(),
            c in "abcdefABCDEF",
            c.isspace(),
            c != "\0",
        ]
        for c in map(chr, range(_VOCAB_SIZE))
    ],
    np.float32,
)
_INFERENCE_BATCH_SIZE = 256


class NetworkWeights(NamedTuple):
    """Network weights: embedding, convolution, and two dense layers after max and sum pooling."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def encode_windows(
    findings: Sequence[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return character id windows for ``(before, value, after)``, and each window's finding index.

    A long value is split across as many windows as needed, each with the same context.
    """
    windows, finding_indices = [], []
    for i, (before, value, after) in enumerate(findings):
        left = before[-BEFORE:].rjust(BEFORE, "\0")
        right = after[:AFTER].ljust(AFTER, "\0")
        for end in (*range(VALUE, len(value), VALUE), len(value)):
            windows.append(
                left + value[max(0, end - VALUE) : end].ljust(VALUE, "\0") + right
            )
            finding_indices.append(i)
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    char_ids = np.minimum(code_points, _VOCAB_SIZE - 1).astype(np.uint8)
    return char_ids.reshape(-1, BEFORE + VALUE + AFTER), np.array(
        finding_indices, np.int64
    )


def predict_logits(
    weights: NetworkWeights, findings: Sequence[tuple[str, str, str]]
) -> np.ndarray:
    """Return the maximum logit across each finding's windows."""
    windows, finding_indices = encode_windows(findings)
    logits = np.full(len(findings), -np.inf)
    for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
        batch = slice(start, start + _INFERENCE_BATCH_SIZE)
        np.maximum.at(
            logits, finding_indices[batch], forward(weights, windows[batch])[-1]
        )
    return logits


def fit_network(
    findings: Sequence[tuple[str, str, str]], labels: np.ndarray, steps: int
) -> NetworkWeights:
    """Train the network to minimise log loss on boolean ``labels``, initialised from a fixed seed."""
    rng = np.random.default_rng(0)

    def init_layer(n_inputs: int, n_outputs: int) -> tuple[np.ndarray, np.ndarray]:
        matrix = rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs)).astype(np.float32)
        return matrix, np.zeros(n_outputs, np.float32)

    weights = NetworkWeights(
        rng.normal(0, 0.3, (_VOCAB_SIZE, _EMBEDDING)).astype(np.float32),
        *init_layer(_KERNEL * (_EMBEDDING + _CHAR_FEATURES.shape[1]), _FILTERS),
        *init_layer(2 * len(_POOLING_REGIONS) * _FILTERS, _HIDDEN),
        *init_layer(_HIDDEN, 1),
    )
    windows, finding_indices = encode_windows(findings)

    def compute_batch_gradients(batch: np.ndarray) -> NetworkWeights:
        return gradients(weights, windows[batch], labels[finding_indices[batch]])

    optimize_with_adam(
        weights, compute_batch_gradients, len(windows), steps, batch_size=48, rate=0.015
    )
    return weights


def forward(weights: NetworkWeights, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run the forward pass and return each layer's output, ending with one logit per window."""
    embedding_table = np.hstack([weights.embedding, _CHAR_FEATURES])
    patches = embedding_table[_extract_kernel_patches(windows)].reshape(
        windows.size, -1
    )
    activations = np.maximum(patches @ weights.kernel + weights.kernel_bias, 0)
    activations = (
        activations.reshape(*windows.shape, _FILTERS) * (windows > 0)[..., None]
    )
    pooled = np.hstack(
        [activations[:, region].max(axis=1) for region in _POOLING_REGIONS]
        + [activations[:, region].sum(axis=1) / BEFORE for region in _POOLING_REGIONS]
    )
    hidden = np.maximum(pooled @ weights.hidden + weights.hidden_bias, 0)
    return (
        patches,
        activations,
        pooled,
        hidden,
        (hidden @ weights.output + weights.output_bias)[:, 0],
    )


def gradients(
    weights: NetworkWeights, windows: np.ndarray, labels: np.ndarray
) -> NetworkWeights:
    """Compute the gradients of the mean log loss by backpropagation."""
    patches, activations, pooled, hidden, logits = forward(weights, windows)
    grad_logits = (sigmoid(logits) - labels)[:, None] / len(labels)
    grad_hidden = grad_logits @ weights.output.T * (hidden > 0)
    grad_pooled = (grad_hidden @ weights.hidden.T).reshape(
        len(labels), 2, len(_POOLING_REGIONS), 1, _FILTERS
    )
    grad_activations = np.zeros_like(activations)
    for i, region in enumerate(_POOLING_REGIONS):
        max_indices = activations[:, region].argmax(axis=1, keepdims=True)
        np.put_along_axis(
            grad_activations[:, region], max_indices, grad_pooled[:, 0, i], axis=1
        )
        grad_activations[:, region] += grad_pooled[:, 1, i] / BEFORE
    grad_activations = (grad_activations * (activations > 0)).reshape(-1, _FILTERS)
    grad_inputs = (grad_activations @ weights.kernel.T).reshape(
        windows.size * _KERNEL, -1
    )
    char_ids = _extract_kernel_patches(windows).ravel().astype(np.intp)
    grad_embedding = [
        np.bincount(char_ids, column, _VOCAB_SIZE)
        for column in grad_inputs.T[:_EMBEDDING]
    ]
    return NetworkWeights(
        np.transpose(grad_embedding),
        patches.T @ grad_activations,
        grad_activations.sum(axis=0),
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits,
        grad_logits.sum(axis=0),
    )


def _extract_kernel_patches(windows: np.ndarray) -> np.ndarray:
    """Return the character ids in the kernel's receptive field at each position."""
    padded = np.pad(windows, ((0, 0), (_KERNEL // 2, _KERNEL // 2)))
    return sliding_window_view(padded, _KERNEL, axis=1)
