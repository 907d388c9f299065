"""Signature trees over shingle sets, with dual-tree traversal within a single task.

A node summarises the sets below it with the OR of their bitmaps and the range of their sizes. This
bounds the overlap between any set under one node and any set under another, so most node pairs are
pruned without comparing their sets. The same bound applies to the tree levels that Spark traverses.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.llm.batches import sizes_to_offsets, get_value_lengths
from reelrank.operators.arrays import UnionFind, codes, flat, owners, ranges

_FANOUT = 4
_BITS_PER_SHINGLE = 8
# Number of 64-bit bitmap words compared per batch.
_WORDS_PER_BATCH = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


class Signatures(NamedTuple):
    """The nodes of one tree level; every field has one element per node."""

    bitmap: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    min_private: np.ndarray
    """Minimum per-set count of shingles that cannot match here; the bitmap excludes them."""
    max_hidden: np.ndarray
    """Maximum per-set count of shingles lost to bit collisions in the bitmap."""
    min_family: np.ndarray
    """Equal to ``max_family`` only if all sets are known to match the same other set."""
    max_family: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Signatures":
        """Return the nodes at ``indices``."""
        return Signatures(*(field[indices] for field in self))

    def merged(self, starts: np.ndarray) -> "Signatures":
        """Build one parent for each run of nodes beginning at an index in ``starts``."""
        reducers = {"bit": np.bitwise_or, "min": np.minimum, "max": np.maximum}
        fields = self._asdict().items()
        return Signatures(
            *(reducers[name[:3]].reduceat(field, starts) for name, field in fields)
        )


def is_similar(overlap, first_size, second_size, threshold: Fraction):
    """Check whether Jaccard similarity meets ``threshold``; accepts scalars, arrays or columns."""
    union = first_size + second_size - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def may_link(a, b, common_bits, threshold: Fraction):
    """Check whether two nodes may yield a new edge; accepts :class:`Signatures` or equivalent structs."""

    def passes_bounds(node, other):
        size_bound = node.max_size - node.min_private
        bitmap_bound = common_bits + node.max_hidden
        passes_size = is_similar(size_bound, node.max_size, other.min_size, threshold)
        return passes_size & is_similar(
            bitmap_bound, node.min_size, other.min_size, threshold
        )

    families_may_differ = (a.max_family > b.min_family) | (b.max_family > a.min_family)
    return families_may_differ & passes_bounds(a, b) & passes_bounds(b, a)


def build_leaf_signatures(
    sets: pa.Table | pa.RecordBatch, shingle_ids: np.ndarray, n_words: int
) -> Signatures:
    """Build one leaf per ``(size, shingles, family)`` row, given an integer for each shingle."""
    shingle_counts = get_value_lengths(sets["shingles"])
    sizes = sets["size"].to_numpy()
    bitmap = np.zeros((len(sets), n_words), np.int64)
    word_indices = owners(sets["shingles"]) * n_words + (shingle_ids >> 6) % n_words
    np.bitwise_or.at(bitmap.ravel(), word_indices, 1 << (shingle_ids & 63))
    family_bounds = (
        sets["family"].fill_null(bound).to_numpy()
        for bound in (_INT64_INFO.min, _INT64_INFO.max)
    )
    return Signatures(
        bitmap,
        sizes,
        sizes,
        sizes - shingle_counts,
        shingle_counts - _count_bits(bitmap),
        *family_bounds
    )


class BlockJoin:
    """Similarity join of the first ``n_left`` sets with the rest, or a self-join if none remain."""

    def __init__(self, sets: pa.Table, n_left: int, threshold: Fraction):
        # Encoding shingles in order of appearance avoids bit collisions among similar sets.
        self.shingles = codes(flat(sets["shingles"]))
        self.threshold = threshold
        self.names = sets["node"].to_numpy()
        self.sizes = sets["size"].to_numpy()
        self.offsets = sizes_to_offsets(get_value_lengths(sets["shingles"]))
        self.is_marked = np.zeros(len(self.shingles), bool)
        n_words = len(self.shingles) * _BITS_PER_SHINGLE // (64 * len(sets)) + 1
        self.candidates = find_candidate_pairs(
            build_leaf_signatures(sets, self.shingles, n_words), n_left, threshold
        )

    def spanning_edges(self) -> pa.Table:
        """Return ``(source, target)`` edges of a forest spanning the connected components."""
        forest = UnionFind(len(self.names))
        for probe, candidates in self._partners():
            unconnected = candidates[forest.groups[candidates] != forest.groups[probe]]
            if unconnected.size:
                matches = unconnected[self._verified(probe, unconnected) > 0]
                forest.link(np.full(len(matches), probe), matches)
        component_ids = forest.lowest(self.names)
        return pa.table({"source": self.names, "target": component_ids}).filter(
            self.names != component_ids
        )

    def all_links(self) -> pa.Table:
        """Return ``(source, target, jaccard)`` for every edge, with the lower node id as source."""
        parts = [(self.names[:0], self.names[:0], np.zeros(0))]
        for probe, candidates in self._partners():
            jaccard = self._verified(probe, candidates)
            node_id = self.names[probe]
            is_match = (jaccard > 0) & (self.names[candidates] != node_id)
            match_ids = self.names[candidates[is_match]]
            parts.append(
                (
                    np.minimum(node_id, match_ids),
                    np.maximum(node_id, match_ids),
                    jaccard[is_match],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*parts))), ["source", "target", "jaccard"]
        )

    def _partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate pairs grouped by left set, one traversal batch at a time."""
        for left, right in self.candidates:
            order = np.argsort(left, kind="stable")
            probes, starts = np.unique(left[order], return_index=True)
            yield from zip(probes.tolist(), np.split(right[order], starts[1:]))

    def _verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's Jaccard similarity to ``probe``, or 0 if below the threshold."""
        probe_shingles = self.shingles[self.offsets[probe] : self.offsets[probe + 1]]
        starts = self.offsets[candidates]
        counts = self.offsets[candidates + 1] - starts
        self.is_marked[probe_shingles] = True
        cumulative_hits = sizes_to_offsets(
            self.is_marked[self.shingles[ranges(starts, counts)]]
        )
        self.is_marked[probe_shingles] = False
        overlaps = np.diff(cumulative_hits[sizes_to_offsets(counts)])
        sizes = self.sizes[candidates]
        is_match = is_similar(overlaps, self.sizes[probe], sizes, self.threshold)
        return is_match * overlaps / (self.sizes[probe] + sizes - overlaps)


def find_candidate_pairs(
    leaves: Signatures, n_left: int, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the leaf pairs that dual-tree traversal cannot prune."""
    n_leaves, n_words = leaves.bitmap.shape
    right_start = n_left % n_leaves
    left_tree = [leaves.take(slice(n_left))]
    right_tree = [leaves.take(slice(right_start, None))]
    while max(len(left_tree[-1].bitmap), len(right_tree[-1].bitmap)) > 1:
        for tree in (left_tree, right_tree):
            tree.append(tree[-1].merged(np.arange(0, len(tree[-1].bitmap), _FANOUT)))
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    batch_size = max(1, _WORDS_PER_BATCH // (_FANOUT**2 * (n_words + len(leaves))))

    def prune_pairs(level: int, left: np.ndarray, right: np.ndarray):
        is_valid = (left < len(left_tree[level].bitmap)) & (
            right < len(right_tree[level].bitmap)
        )
        if not right_start:
            is_valid &= left <= right if level else left < right
        left, right = left[is_valid], right[is_valid]
        a = left_tree[level].take(left)
        b = right_tree[level].take(right)
        is_candidate = may_link(a, b, _count_bits(a.bitmap & b.bitmap), threshold)
        return left[is_candidate], right[is_candidate]

    stack = [(len(left_tree), np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left, right = stack.pop()
        left, right = prune_pairs(
            level - 1,
            (left[:, None] * _FANOUT + left_child).ravel(),
            (right[:, None] * _FANOUT + right_child).ravel(),
        )
        if level == 1:
            yield left, right + right_start
        else:
            starts = range(0, len(left), batch_size)
            stack += [
                (level - 1, left[i : i + batch_size], right[i : i + batch_size])
                for i in starts
            ]


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps.view(np.uint64)).sum(axis=1, dtype=np.int64)
