"""Score one cell: a bounded set of probe vectors against a bounded set of target vectors.

A vector's *suffix* at a feature consists of that feature and all more frequent ones. The product of
two vectors' suffix norms bounds the contribution of those features to their cosine (Anastasiu and
Karypis, ICDE 2014). Partial scores are therefore accumulated only over the relevant prefix of each
posting list, and the exact cosine is computed only for pairs that can still meet the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.scoring import SCORE_DECIMAL_PLACES
from reelrank.operators.arrays import (
    TIE_MARGIN,
    UnionFind,
    top_k_per_group,
    chunks,
    codes,
    flat,
    coalesce_blocks,
    owners,
    ranges,
)
from reelrank.operators.cells import Blocks

MATCH_SCHEMA = "seed long, neighbor long, cosine double"

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# Fraction of a probe's threshold that partial scores may omit. Higher values scan fewer postings
# but require more exact dot products.
_MAX_RESIDUAL_FRACTION = 0.25
# Approximate limits on vector entries and score accumulator slots per probe block.
_BLOCK_ENTRIES, _BLOCK_SUMS = 3_000, 1 << 22
_PRODUCTS_PER_BATCH = 30_000
_PAIRS_PER_BATCH = 30_000
_BOUND_QUANTIZATION_STEPS = 1 << 20


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria for selecting matches among pairs with a positive cosine."""

    k: int | None = None
    """Keep only the top ``k`` matches per probe."""
    floor: float = 0.0
    """Minimum cosine after rounding, inclusive."""
    tolerance: float = 0.0
    """When selecting matches, ignore frequent features that add less than this to a cosine."""
    one_way: bool = False
    """Emit each pair in one direction only. Probes and targets must be the same vectors."""
    spanning: bool = False
    """Emit only enough pairs to preserve connected components. Their cosines are meaningless."""


def score_cell(probes: pa.Table, targets: pa.Table, wanted: MatchCriteria) -> Blocks:
    """Yield matching pairs that share a non-passive feature and meet their probe's threshold."""
    cell = Cell(probes, targets, wanted)
    matches = cell.matches()
    if wanted.spanning:
        yield _to_spanning_edges(matches, cell.probes.items, cell.targets.items)
        return
    for probe, target, cosine in matches:
        yield cell.probes.items[probe], cell.targets.items[target], cosine


class _FlatVectors:
    """Probe or target vectors in a flat CSR-style layout. ``reaches`` holds the suffix norms."""

    def __init__(self, vectors: pa.Table, features: np.ndarray):
        self.items = vectors["item"].to_numpy()
        self.features = features
        self.groups = vectors["group"].to_numpy()
        self.rows = owners(vectors["weights"])
        self.weights = flat(vectors["weights"])
        self.offsets = np.searchsorted(self.rows, np.arange(len(vectors) + 1))
        n_active = np.diff(self.offsets) - vectors["n_passive"].to_numpy()
        self.listed, ends = ranges(self.offsets[:-1], n_active), self.offsets[
            1:
        ].repeat(n_active)
        squares = self.weights**2
        prefix_sums = np.append(0, np.cumsum(squares))
        # The epsilon covers floating-point error in the cumulative sum.
        self.reaches = np.sqrt(prefix_sums[ends] - prefix_sums[self.listed] + 1e-7)
        squares[self.listed] = 0
        self.passive = np.sqrt(np.bincount(self.rows, squares, len(vectors)))


class Cell:
    """An inverted index of targets, sorted by descending suffix norm, and the probes to look up."""

    def __init__(self, probes: pa.Table, targets: pa.Table, wanted: MatchCriteria):
        left, right = (
            pc.list_flatten(table["features"]) for table in (probes, targets)
        )
        features = codes(
            pa.chunked_array(left.chunks + right.chunks, left.type).combine_chunks()
        )
        n_features = features.max(initial=0) + 1
        self.probes = _FlatVectors(probes, features[: len(left)])
        self.wanted = wanted
        self.targets = entries = _FlatVectors(targets, features[len(left) :])
        keys = _posting_sort_keys(
            entries.features[entries.listed], np.minimum(entries.reaches, 1)
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        postings = entries.listed[order]
        self.list_starts = self.keys.searchsorted(
            np.arange(n_features + 1) * _BOUND_QUANTIZATION_STEPS
        )
        self.listed_rows = entries.rows[postings]
        self.listed_weights = entries.weights[postings]
        min_threshold = max(wanted.floor - 0.5 * 10.0**-SCORE_DECIMAL_PLACES, 0.0)
        self.floors = np.maximum(probes["floor"].to_numpy() - TIE_MARGIN, min_threshold)
        self.lacks_floor = probes["floor"].to_numpy() <= wanted.floor
        # Per-probe upper bound on the contribution of passive features, which are not indexed.
        self.passive = self.probes.passive * entries.passive.max() + TIE_MARGIN
        # Scratch lookup tables, reset to zero after each use. Only the slots in use are touched.
        self.columns = np.zeros(n_features, np.intp)
        self.sums = np.zeros(2 * _BLOCK_SUMS + len(targets))

    def matches(self) -> Iterator[Matches]:
        """Yield the results of :meth:`search` for all probes, one block at a time."""
        row_overhead = max(8, _BLOCK_ENTRIES * len(self.targets.items) // _BLOCK_SUMS)
        for block in chunks(
            np.diff(self.probes.offsets) + row_overhead, _BLOCK_ENTRIES
        ):
            yield from self.search(block)

    def search(self, block: slice) -> Iterator[Matches]:
        """Yield ``(probe, target, cosine)`` for a block of probes, using row indices as IDs.

        Highly similar vectors cannot be pruned early, so exact scores are computed for a few probes
        at a time. All matches for a given probe are yielded in the same batch.
        """
        entry_range = self.probes.offsets[[block.start, block.stop]]
        k = self.wanted.k
        lookups = np.arange(*self.probes.listed.searchsorted(entry_range))
        for rare_lookups in self._rarest(lookups, k) if k else ():
            for probe, _, partial_scores, _ in self._summed_pairs(rare_lookups, block):
                self._raise_floors(probe, partial_scores)
        for probe, target in self._hopeful_pairs(lookups, block):
            cosine = self._dots(probe, target, block)
            (hits,) = (cosine > self.floors[probe]).nonzero()
            if k:
                items = self.targets.items[target[hits]]
                hits = hits[
                    top_k_per_group(probe[hits] - block.start, cosine[hits], items, k)
                ]
            yield probe[hits], target[hits], cosine[hits]

    def stretches(
        self, lookups: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the posting list prefix to scan for each lookup.

        A prefix ends where the product of the suffix norms falls below the lookup's cutoff.
        """
        features = self.probes.features[self.probes.listed[lookups]]
        end_keys = _posting_sort_keys(features, cutoffs / self.probes.reaches[lookups])
        starts = self.list_starts[features]
        return starts, self.keys.searchsorted(end_keys, "right") - starts

    def _hopeful_pairs(self, lookups: np.ndarray, block: slice) -> Blocks:
        """Yield candidate pairs, raising each probe's threshold to its k-th best partial score."""
        for probe, target, partial_scores, residual_bounds in self._summed_pairs(
            lookups, block
        ):
            self._raise_floors(probe, partial_scores)
            is_candidate = partial_scores + residual_bounds >= self.floors[probe]
            if self.wanted.one_way:
                is_cross_group = (
                    self.probes.groups[probe] != self.targets.groups[target]
                )
                is_candidate &= is_cross_group | (
                    self.probes.items[probe] <= self.targets.items[target]
                )
            yield probe[is_candidate], target[is_candidate]

    def _summed_pairs(self, lookups: np.ndarray, block: slice) -> Blocks:
        """Yield ``(probe, target, partial_score, residual_bound)`` for candidate pairs.

        A pair is kept if its partial score plus its residual bound meets the probe's threshold.
        """
        entries = self.probes.listed[lookups]
        n_targets = len(self.targets.items)
        probe_rows = self.probes.rows[entries] - block.start
        weights = self.probes.weights[entries]
        thresholds = self.floors[block]
        passive = self.passive[block]
        # If partial scores cannot prune any pair, scan only the prefixes that can contain a match.
        cutoffs = thresholds * np.where(
            passive < (1 - _MAX_RESIDUAL_FRACTION) * thresholds,
            _MAX_RESIDUAL_FRACTION,
            1,
        )
        residual_bounds = cutoffs + passive
        min_scores = (thresholds - residual_bounds)[probe_rows]
        starts, lengths = self.stretches(
            lookups, cutoffs.clip(self.wanted.tolerance)[probe_rows]
        )
        offsets = np.flatnonzero(np.diff(probe_rows, prepend=-1, append=-1))

        def score_batch(batch: slice) -> tuple[np.ndarray, np.ndarray]:
            span = slice(offsets[batch.start], offsets[batch.stop])
            sizes = lengths[span]
            base = probe_rows[span.start] * n_targets
            postings = ranges(starts[span], sizes)
            slots = (probe_rows[span] * n_targets - base).repeat(
                sizes
            ) + self.listed_rows.take(postings)
            products = weights[span].repeat(sizes) * self.listed_weights.take(postings)
            np.add.at(self.sums, slots, products)
            candidates = np.sort(
                slots[self.sums.take(slots) >= min_scores[span].repeat(sizes)]
            )
            candidates = candidates[np.diff(candidates, prepend=-1) > 0]
            partial_scores = self.sums[candidates]
            self.sums[slots] = 0
            return candidates + base, partial_scores

        batches = chunks(
            np.diff(np.append(0, np.cumsum(lengths))[offsets]), _PRODUCTS_PER_BATCH
        )
        for slots, partial_scores in coalesce_blocks(
            map(score_batch, batches), _PAIRS_PER_BATCH
        ):
            row, target = np.divmod(slots, n_targets)
            yield row + block.start, target, partial_scores, residual_bounds[row]

    def _raise_floors(self, probe: np.ndarray, partial_scores: np.ndarray) -> None:
        if (k := self.wanted.k) and len(probe) >= k:
            starts = np.flatnonzero(np.diff(probe[: len(probe) - k + 1], prepend=-1))
            kth = starts[probe[starts] == probe[starts + k - 1]] + k - 1
            offsets = 2.0 * (probe - probe[0])
            kth_scores = (
                offsets[kth] - np.sort(offsets - partial_scores)[kth] - TIE_MARGIN
            )
            self.floors[probe[kth]] = np.maximum(self.floors[probe[kth]], kth_scores)

    def _rarest(self, lookups: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """Yield growing sets of rarest-feature lookups to initialize missing probe thresholds."""
        lookups = lookups[
            self.lacks_floor[self.probes.rows[self.probes.listed[lookups]]]
        ]
        entries = self.probes.listed[lookups]
        probe_rows = self.probes.rows[entries]
        features = self.probes.features[entries]
        offsets = np.append(
            0, np.cumsum(self.list_starts[features + 1] - self.list_starts[features])
        )
        starts, ends = (
            offsets[probe_rows.searchsorted(probe_rows, side)]
            for side in ("left", "right")
        )
        budget = 8 * k
        while (should_scan := 8 * budget < ends - starts).any():
            yield lookups[should_scan & (offsets[1:] - starts <= budget)]
            budget *= 16

    def _dots(self, probe: np.ndarray, target: np.ndarray, block: slice) -> np.ndarray:
        span = slice(*self.probes.offsets[[block.start, block.stop]])
        # Build a dense weight matrix with one column per feature in the block and one for the rest.
        block_features, columns = np.unique(
            self.probes.features[span], return_inverse=True
        )
        self.columns[block_features] = np.arange(1, len(block_features) + 1)
        weights = np.zeros((block.stop - block.start, len(block_features) + 1))
        weights[self.probes.rows[span] - block.start, columns + 1] = (
            self.probes.weights[span]
        )
        starts = self.targets.offsets[target]
        dot_products = np.zeros(len(target))
        sizes = self.targets.offsets[target + 1] - starts
        for batch in chunks(sizes, _PRODUCTS_PER_BATCH):
            entries = ranges(starts[batch], sizes[batch])
            indices = self.columns.take(self.targets.features.take(entries))
            indices += ((probe[batch] - block.start) * weights.shape[1]).repeat(
                sizes[batch]
            )
            products = weights.take(indices) * self.targets.weights.take(entries)
            dot_products[batch] = np.add.reduceat(
                products, np.cumsum(sizes[batch]) - sizes[batch]
            )
        self.columns[block_features] = 0
        return dot_products


def _posting_sort_keys(features: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Build keys that sort by feature, then by descending suffix norm.

    A norm above 1 sorts before the feature's posting list.
    """
    steps = np.clip(
        np.floor((1 - norms) * _BOUND_QUANTIZATION_STEPS),
        -1,
        _BOUND_QUANTIZATION_STEPS - 1,
    )
    return features * _BOUND_QUANTIZATION_STEPS + steps.astype(np.int64)


def _to_spanning_edges(
    matches: Iterator[Matches], seeds: np.ndarray, neighbors: np.ndarray
) -> Matches:
    """Link each matched item to the smallest item ID in its connected component."""
    items, node_ids = np.unique(np.concatenate([seeds, neighbors]), return_inverse=True)
    union_find = UnionFind(len(items))
    is_paired = np.zeros(len(items), bool)
    for probe, target, _ in matches:
        endpoints = node_ids[probe], node_ids[len(seeds) + target]
        union_find.link(*endpoints)
        is_paired[np.concatenate(endpoints)] = True
    return (
        items[is_paired],
        union_find.lowest(items)[is_paired],
        np.ones(is_paired.sum()),
    )
