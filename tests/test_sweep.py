"""Check that large searches avoid replicating vectors across cells and bound task memory."""

import gc
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from reelrank.operators.partitioning import core_count
from reelrank.operators.similarity import neighbors, sweep
from reelrank.operators.similarity.cell import MatchCriteria
from reelrank.operators.similarity.routing import DEFAULT_LIMITS, PartitionLimits
from reelrank.operators.similarity.vectors import Vectors, pack_vectors
from tests.helpers import assert_close, create_df, collect_sorted

K, N_ITEMS = 4, 200
SMALL_CELLS = PartitionLimits(cell_entries=200)


@pytest.fixture(scope="module")
def counts() -> np.ndarray:
    rng = np.random.default_rng(3)
    mask = rng.random((N_ITEMS, 60)) < 1 / np.arange(1, 61) ** 0.8
    return mask * rng.integers(1, 3, mask.shape)


@pytest.fixture(scope="module")
def cosines(counts) -> np.ndarray:
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.fixture(scope="module")
def vectors(spark, counts):
    items, features = counts.nonzero()
    rows = zip(
        items,
        features,
        counts[items, features] * 1.0,
        (counts > 0).sum(axis=0)[features],
    )
    schema = "item bigint, feature bigint, weight double, frequency bigint"
    return pack_vectors(create_df(spark, schema, list(rows)))


@pytest.fixture
def dealt_rows(vectors, monkeypatch) -> list[int]:
    """Record the row count of each DataFrame repartitioned into cells or blocks."""
    row_counts, df_class = [], type(vectors.distinct)

    def record_row_count(df, *args, original=df_class.repartitionById):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(df_class, "repartitionById", record_row_count)
    return row_counts


def nearest(
    cosines: np.ndarray, seeds=range(N_ITEMS), itself: bool = False
) -> list[tuple]:
    expected = []
    for seed in seeds:
        order = np.argsort(-cosines[seed].round(9), kind="stable")
        top_k = [item for item in order if itself or item != seed][:K]
        expected += [
            (seed, rank, item, cosines[seed, item])
            for rank, item in enumerate(top_k, 1)
        ]
    return expected


def test_exact_search_does_not_replicate_vectors(vectors, cosines, dealt_rows):
    assert_close(
        neighbors.find_nearest_neighbors(vectors, K, limits=SMALL_CELLS),
        nearest(cosines),
    )
    assert sum(dealt_rows) < 3 * N_ITEMS + core_count(vectors.distinct)


def test_probe_shards_can_be_split_across_tasks(vectors, cosines, monkeypatch):
    monkeypatch.setattr(sweep, "_SHARDS_PER_TASK", 5)
    assert_close(
        neighbors.find_nearest_neighbors(vectors, K, limits=PartitionLimits(100)),
        nearest(cosines),
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_large_search_does_not_start_second_worker_pool(
    vectors, cosines, monkeypatch, kind
):
    monkeypatch.delattr(GroupedData.__base__, "applyInArrow")
    features = F.col("features").cast(f"array<{kind}>")
    probes, targets = (
        Vectors(vectors.distinct.withColumn("features", features), vectors.members)
        for _ in range(2)
    )
    assert_close(
        neighbors.search(probes, targets, K, SMALL_CELLS), nearest(cosines, itself=True)
    )


def test_small_probe_set_searches_all_shards(spark, vectors, cosines):
    probes = vectors.subset(create_df(spark, "item bigint", [(7,), (150,)]))
    actual = neighbors.search(probes, vectors, K, SMALL_CELLS)
    assert_close(actual, nearest(cosines, [7, 150], itself=True))


def test_approximate_search_does_not_replicate_vectors(vectors, cosines, dealt_rows):
    actual = collect_sorted(
        neighbors.find_nearest_neighbors(vectors, K, limits=SMALL_CELLS, tolerance=0.15)
    )
    assert [cosine for *_, cosine in actual] == pytest.approx(
        [cosines[row[::2]] for row in actual]
    )
    n_retrieved, n_relevant = (
        sum(row[3] >= 0.3 for row in rows) for rows in (actual, nearest(cosines))
    )
    assert n_retrieved >= 0.98 * n_relevant
    assert sum(dealt_rows) < 3 * N_ITEMS + core_count(vectors.distinct)


def test_task_memory_is_bounded_regardless_of_shard_count():
    n_features = 40
    n_vectors = DEFAULT_LIMITS.cell_entries // n_features

    def make_block(block_id: int) -> pa.Table:
        features = np.arange(n_vectors * n_features)
        offsets = pa.array(np.arange(n_vectors + 1) * n_features, pa.int32())
        weights = np.full(len(features), n_features**-0.5 / (1 + block_id))
        return pa.table(
            {
                "item": np.arange(n_vectors) + block_id * n_vectors,
                "group": np.full(n_vectors, block_id),
                "features": pa.ListArray.from_arrays(offsets, features),
                "weights": pa.ListArray.from_arrays(offsets, weights),
                "n_passive": np.zeros(n_vectors, int),
            }
        )

    def measure_peak_bytes(n_shards: int) -> int:
        tracemalloc.start()
        try:
            list(
                sweep.score_shards(
                    make_block(0), map(make_block, range(n_shards)), MatchCriteria(2)
                )
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    few_shards_peak = measure_peak_bytes(3)
    many_shards_peak = measure_peak_bytes(9)
    assert many_shards_peak < 1.1 * few_shards_peak < 200 << 20


def test_shards_without_matches_retain_negligible_memory():
    def make_block(n_vectors: int, first_feature: int) -> pa.Table:
        features = list(range(first_feature, first_feature + 100))
        vector = {
            "group": 0,
            "features": features,
            "weights": [0.1] * 100,
            "n_passive": 0,
        }
        return pa.Table.from_pylist(
            [vector | {"item": item} for item in range(n_vectors)]
        )

    probes = make_block(2000, 0)
    disjoint_shard = make_block(1, 100)
    memory_samples = []

    def iter_shards():
        for _ in range(20):
            gc.collect()
            memory_samples.append(tracemalloc.get_traced_memory()[0])
            yield disjoint_shard

    tracemalloc.start()
    try:
        ((seeds, _, _),) = sweep.score_shards(probes, iter_shards(), MatchCriteria(2))
    finally:
        tracemalloc.stop()
    assert not seeds.size
    assert np.median(np.diff(memory_samples)) < 5000
