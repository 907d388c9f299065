"""NumPy helpers for processing bounded blocks of data within a Spark task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.scoring import SCORE_DECIMAL_PLACES

# Scores within this margin may tie after rounding, so pruning must not separate them.
TIE_MARGIN = 2 * 10.0**-SCORE_DECIMAL_PLACES


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten ``lists`` into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def owners(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent list index of each element returned by :func:`flat`."""
    sizes = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    indices = (starts + sizes - np.cumsum(sizes)).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def chunks(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def coalesce_blocks(
    blocks: Iterable[Sequence[np.ndarray]], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate whole columnar ``blocks`` so all but the last have at least ``min_rows`` rows."""
    pending, n_rows = [], 0
    for block in blocks:
        if len(block[0]):
            pending.append(block)
            n_rows += len(block[0])
        if n_rows >= min_rows:
            yield [np.concatenate(column) for column in zip(*pending)]
            pending, n_rows = [], 0
    if pending:
        yield [np.concatenate(column) for column in zip(*pending)]


def codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer codes."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


def encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of :func:`codes` into a single integer key that sorts by ``first``."""
    return first << 32 | second


def sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a representative index, count and sum for each distinct key, in ascending order."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return (
        order[starts],
        np.diff(starts, append=keys.size),
        np.add.reduceat(values[order], starts),
    )


def positions_in_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position in its group. ``groups`` must be sorted ascending."""
    return np.arange(groups.size) - np.searchsorted(groups, groups)


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, items: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores per group, breaking ties by lowest item.

    ``groups`` must be sorted ascending.
    """
    if not groups.size:
        return groups
    # A single-key sort approximates each group's k-th score, pruning the input to the exact sort.
    sort_keys = groups - (scores - scores.min()) / (np.ptp(scores) + 1)
    sizes = np.bincount(groups)
    cutoffs = np.sort(sort_keys)[
        np.maximum(np.cumsum(sizes) - sizes + np.minimum(sizes, k) - 1, 0)
    ]
    candidates = np.flatnonzero(sort_keys <= cutoffs[groups] + 2 * TIE_MARGIN)
    order = np.lexsort(
        (
            items[candidates],
            -np.round(scores[candidates], SCORE_DECIMAL_PLACES),
            groups[candidates],
        )
    )
    return candidates[order[positions_in_group(groups[candidates]) < k]]


def top_k_in_row(
    scores: np.ndarray, threshold: float, items: np.ndarray, k: int | None
) -> np.ndarray:
    """Return the unordered indices of scores above ``threshold``, limited to the top ``k`` if set."""
    if k is not None and scores.size > k:
        # Bucket the scores: the k-th largest bucket maximum is a lower bound on the k-th score.
        n_buckets = min(scores.size, 16 * k)
        maxima = (
            scores[: scores.size // n_buckets * n_buckets]
            .reshape(-1, n_buckets)
            .max(axis=0)
        )
        maxima.partition(-k)
        threshold = max(threshold, maxima[-k] - TIE_MARGIN)
    (candidates,) = (scores > threshold).nonzero()
    if k is None or candidates.size <= k:
        return candidates
    return candidates[
        np.lexsort(
            (items[candidates], -scores[candidates].round(SCORE_DECIMAL_PLACES))
        )[:k]
    ]


class UnionFind:
    """A disjoint-set structure that tracks connected components among the rows of one task."""

    def __init__(self, n_rows: int):
        self.groups = np.arange(n_rows)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of corresponding rows in ``left`` and ``right``."""
        while (disjoint := self.groups[left] != self.groups[right]).any():
            left = self.groups[left[disjoint]]
            right = self.groups[right[disjoint]]
            np.minimum.at(self.groups, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                compressed := self.groups[self.groups], self.groups
            ):
                self.groups = compressed

    def lowest(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum of ``labels`` within each row's component."""
        min_labels = labels.copy()
        np.minimum.at(min_labels, self.groups, labels)
        return min_labels[self.groups]
