"""Test that per-task memory stays bounded when all vectors are highly similar."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelrank.operators.blocks import flat_map_packed
from reelrank.operators.similarity.cell import MatchCriteria
from reelrank.operators.similarity.sweep import score_shards

K, FEW, MANY = 3, 20, 200
WEIGHTS = 1 + np.random.default_rng(5).random((5000, 4)) / 10
UNIT_VECTORS = WEIGHTS / np.linalg.norm(WEIGHTS, axis=1, keepdims=True)


def block(unit_vectors: np.ndarray, features, n_passive: int) -> pa.Table:
    common = {"group": 0, "features": list(features), "n_passive": n_passive}
    rows = [
        common | {"item": item, "weights": vector}
        for item, vector in enumerate(unit_vectors.tolist())
    ]
    return pa.Table.from_pylist(rows)


def search_and_assert_bounded_memory(
    wanted: MatchCriteria, map_batch, features=range(4), n_passive: int = 0
) -> list:
    """Return ``map_batch`` of each result batch, asserting more probes barely raise peak memory."""
    targets = block(UNIT_VECTORS, features, n_passive)
    peak_bytes = []
    for n_probes in (FEW, MANY):
        probes = block(UNIT_VECTORS[:n_probes], features, n_passive)
        tracemalloc.start()
        try:
            results = [
                map_batch(*batch)
                for batch in score_shards(probes, iter([targets]), wanted)
            ]
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peak_bytes[1] - peak_bytes[0] < 5 << 20
    return results


def pairs(seeds: np.ndarray, neighbors: np.ndarray, _) -> list[tuple[int, int]]:
    return list(zip(seeds.tolist(), neighbors.tolist()))


def nearest() -> list[tuple[int, int]]:
    order = np.argsort(-(UNIT_VECTORS[:MANY] @ UNIT_VECTORS.T).round(9), kind="stable")
    return [(seed, item) for seed in range(MANY) for item in order[seed, :K].tolist()]


def test_nearest_neighbor_search_uses_bounded_memory():
    assert search_and_assert_bounded_memory(MatchCriteria(K), pairs) == [nearest()]


def test_search_supports_string_features():
    terms = ["heist", "bank", "bank heist", "night"]
    assert search_and_assert_bounded_memory(
        MatchCriteria(K), pairs, features=terms
    ) == [nearest()]


def test_spanning_search_uses_bounded_memory():
    criteria = MatchCriteria(floor=0.2, one_way=True, spanning=True)
    assert search_and_assert_bounded_memory(criteria, pairs) == [
        [(item, 0) for item in range(len(UNIT_VECTORS))]
    ]


def test_search_with_passive_features_uses_bounded_memory():
    assert search_and_assert_bounded_memory(MatchCriteria(K), pairs, n_passive=3) == [
        nearest()
    ]


def test_all_pairs_threshold_search_uses_bounded_memory():
    batch_sizes = search_and_assert_bounded_memory(
        MatchCriteria(floor=0.1, one_way=True), lambda seeds, *_: len(seeds)
    )
    assert sum(batch_sizes) == sum(len(UNIT_VECTORS) - seed for seed in range(MANY))


def test_worker_memory_stays_bounded_when_large_batches_follow_small_ones(spark):
    batch_sizes = [1] * 2000 + [10_000] * 200

    def emit_memory_usage(_):
        tracemalloc.start()
        try:
            for size in batch_sizes:
                yield [np.full(size, tracemalloc.get_traced_memory()[0])]
        finally:
            tracemalloc.stop()

    memory_df = flat_map_packed(
        spark.range(1, numPartitions=1), emit_memory_usage, "bytes long"
    )
    n_rows, peak_bytes = memory_df.agg(F.count("*"), F.max("bytes")).first()
    assert n_rows == sum(batch_sizes)
    assert peak_bytes < 10 << 20
