"""Check that similarity search matches the dense matrix under every partitioning strategy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.operators.partitioning import hash_bucket
from reelrank.operators.similarity import cell, neighbors
from reelrank.operators.similarity.routing import (
    PartitionLimits,
    build_grid_schedule,
    routed,
)
from reelrank.operators.similarity.shards import Shards, estimate_lower_bounds
from reelrank.operators.similarity.vectors import pack_vectors
from tests.helpers import assert_close, create_df, collect_sorted

K = 5
PASSIVE_FEATURES = {"genre 0", "genre 1"}
IDS_WITHOUT_VECTOR = [-5, 2, 10_000]

LIMITS = {
    "one cell": PartitionLimits(),
    "grid": PartitionLimits(cell_entries=250),
    "routed": PartitionLimits(cell_entries=100, unrouted_shards=1),
}
PARAMETRIZE_LIMITS = pytest.mark.parametrize("limits", LIMITS.values(), ids=LIMITS)


class SyntheticDataset:
    """Items with skewed features, many exact duplicates, near-duplicates and passive features."""

    def __init__(self, spark):
        rng = random.Random(4)
        self.items = {}
        for item in range(3, 900, 3):
            words = [
                f"w{int(rng.random() ** 3 * 80)}" for _ in range(rng.randrange(1, 9))
            ]
            variants = [
                words,
                words + [f"genre {item % 2}"],
                ["w0", "w7"],
                ["w1", f"own {item}"],
            ]
            self.items[item] = Counter(rng.choices(variants, [3, 3, 4, 1])[0])
        self.items[901], self.items[902] = Counter(["genre 0"]), Counter(["own 902"])
        self.frequency = Counter(
            word for words in self.items.values() for word in words
        )
        self.vectors = self.pack(spark, self.items, least_frequency=2)

    def pack(self, spark, items, least_frequency):
        features = {
            word: word for word, n in self.frequency.items() if n >= least_frequency
        }
        rows = [
            (
                item,
                features.get(word),
                n,
                self.frequency[word],
                word in PASSIVE_FEATURES,
            )
            for item, words in items.items()
            for word, n in words.items()
        ]
        schema = "item bigint, feature string, weight double, frequency bigint, passive boolean"
        return pack_vectors(create_df(spark, schema, rows))

    def row(self, words) -> dict[int, float]:
        """Return the cosine similarity between ``words`` and each item."""

        def cosine(other):
            norm_product = np.linalg.norm([*words.values()]) * np.linalg.norm(
                [*other.values()]
            )
            shared = (words.keys() & other.keys()) - PASSIVE_FEATURES
            return (
                sum(n * other[word] for word, n in words.items()) / norm_product
                if shared
                else 0.0
            )

        return {item: cosine(other) for item, other in self.items.items()}


def best(seed, scores: dict, k=K) -> list[tuple]:
    top_items = sorted(scores, key=lambda item: (-round(scores[item], 9), item))[:k]
    return [(seed, rank, item, scores[item]) for rank, item in enumerate(top_items, 1)]


@pytest.fixture(scope="module")
def collection(spark):
    return SyntheticDataset(spark)


def test_identical_vectors_are_deduplicated(collection):
    assert collection.vectors.members.count() == len(collection.items)
    assert collection.vectors.size.vectors < 0.6 * len(collection.items)


@PARAMETRIZE_LIMITS
@pytest.mark.parametrize("min_cosine", [0, 0.6])
def test_nearest_neighbors_match_brute_force(collection, limits, min_cosine):
    expected = []
    for seed, words in collection.items.items():
        scores = collection.row(words).items()
        candidates = {
            i: c for i, c in scores if i != seed and c > 0 and round(c, 9) >= min_cosine
        }
        expected += best(seed, candidates)
    assert_close(
        neighbors.find_nearest_neighbors(collection.vectors, K, min_cosine, limits),
        expected,
    )


def test_approximate_routed_search_has_high_recall_for_close_neighbors(collection):
    actual = collect_sorted(
        neighbors.find_nearest_neighbors(
            collection.vectors, K, 0, LIMITS["routed"], 0.3
        )
    )
    scores = {
        seed: collection.row(words) | {seed: 0}
        for seed, words in collection.items.items()
    }
    assert [cosine for *_, cosine in actual] == pytest.approx(
        [scores[a][b] for a, _, b, _ in actual]
    )
    close_pairs = {
        (a, b)
        for seed in scores
        for a, _, b, cosine in best(seed, scores[seed])
        if cosine > 0.5
    }
    assert len(close_pairs & {(a, b) for a, _, b, _ in actual}) > 0.95 * len(
        close_pairs
    )


@PARAMETRIZE_LIMITS
def test_nearest_including_self_for_selected_seeds(spark, collection, limits):
    seeds = [-5, 901, 902, *range(300, 600, 3)]
    all_ids = [*collection.items, *IDS_WITHOUT_VECTOR]
    expected = []
    for seed in sorted(seeds):
        words = collection.items.get(seed)
        scores = collection.row(words) | {seed: 1.0} if words else {}
        expected += best(seed, dict.fromkeys(all_ids, 0.0) | scores)
    items_df, seeds_df = (
        create_df(spark, "item bigint", zip(ids)) for ids in (all_ids, seeds)
    )
    assert_close(
        neighbors.find_nearest_including_self(
            collection.vectors, items_df, K, seeds_df, limits
        ),
        expected,
    )


@PARAMETRIZE_LIMITS
def test_search_with_external_queries(spark, collection, limits):
    queries = {n: Counter([f"w{n % 7}", f"w{n % 3}"]) for n in range(30)} | {
        30: Counter(["own 902"])
    }
    expected = []
    for seed, words in queries.items():
        expected += best(
            seed, {item: c for item, c in collection.row(words).items() if c > 0}
        )
    targets = collection.pack(spark, collection.items, least_frequency=1)
    assert_close(
        neighbors.search(collection.pack(spark, queries, 1), targets, K, limits),
        expected,
    )


@PARAMETRIZE_LIMITS
@pytest.mark.parametrize("min_cosine", [0, 0.5])
def test_similar_pairs_match_brute_force(collection, limits, min_cosine, monkeypatch):
    monkeypatch.setattr(neighbors, "_COPIES_PER_PAGE", 7)
    expected = [
        (seed, item, cosine)
        for seed, words in collection.items.items()
        for item, cosine in (collection.row(words) | {seed: 1.0}).items()
        if cosine > 0 and round(cosine, 9) >= min_cosine
    ]
    assert_close(
        neighbors.find_similar_pairs(collection.vectors, min_cosine, limits), expected
    )


@PARAMETRIZE_LIMITS
@pytest.mark.parametrize("min_cosine", [0.1, 0.7])
def test_spanning_pairs_preserve_components_with_fewer_edges(
    collection, limits, min_cosine
):
    def find_components(pairs) -> set[frozenset]:
        components = {item: frozenset([item]) for item in collection.items}
        for a, b in pairs:
            if b not in components[a]:
                components |= dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
        return set(components.values())

    all_pairs = [
        (seed, item)
        for seed, words in collection.items.items()
        for item, cosine in collection.row(words).items()
        if round(cosine, 9) >= min_cosine
    ]
    pairs = collect_sorted(
        neighbors.find_spanning_pairs(collection.vectors, min_cosine, limits)
    )
    assert find_components(pairs) == find_components(all_pairs)
    assert len(pairs) < len(all_pairs) / 10


@pytest.fixture(scope="module")
def families(spark) -> Shards:
    """Split 240 vectors into 12 shards: clusters of five, each with one of three common terms."""
    postings = [(item, -1 - item % 3, 1.0, 80) for item in range(240)]
    postings += [(item, item % 48, 3.0 + item // 48, 5) for item in range(240)]
    schema = "item bigint, feature bigint, weight double, frequency bigint"
    return Shards.by_content(pack_vectors(create_df(spark, schema, postings)), 12)


def test_probe_is_routed_only_to_its_cluster_shard(families):
    vectors = families.targets
    shard_by_item = dict(collect_sorted(families.homes))
    lower_bounds = estimate_lower_bounds(vectors, vectors, 3)
    routes = collect_sorted(
        families.visits(vectors, lower_bounds).select("item", "shards")
    )
    assert routes == [(item, [shard_by_item[item % 48]]) for item in range(240)]
    assert set(Counter(shard_by_item.values()).values()) == {20}

    hash_assignments = vectors.distinct.select(
        "item", hash_bucket(12, "item").alias("shard")
    )
    hash_routes = Shards(vectors, hash_assignments, 12).visits(vectors, lower_bounds)
    assert hash_routes.agg(F.avg(F.size("shards"))).first()[0] > 4


def test_small_lower_bound_routes_probe_only_to_shards_sharing_its_common_term(
    families,
):
    lower_bounds = families.homes.select("item", F.lit(0.01).alias("floor"))
    routes = families.visits(families.targets, lower_bounds)
    assert collect_sorted(routes.groupBy(F.size("shards")).count()) == [(4, 240)]


@pytest.mark.parametrize("n_groups", [11, 12, None])
def test_one_way_schedule_covers_all_pairs_with_about_half_the_comparisons(
    families, n_groups
):
    def collect_scheduled_pairs(one_way: bool) -> list[tuple]:
        vectors = families.targets
        criteria = cell.MatchCriteria(one_way=one_way)
        if n_groups:
            schedule = build_grid_schedule(
                vectors, vectors, criteria, PartitionLimits(3 * (480 // n_groups + 1))
            )
        else:
            schedule = routed(vectors, families, criteria, PartitionLimits(120))
        sides = (
            side.select("cell", "item")
            for side in (schedule.visitors, schedule.residents)
        )
        return collect_sorted(next(sides).join(next(sides), "cell").drop("cell"))

    one_way_pairs = collect_scheduled_pairs(one_way=True)
    two_way_pairs = collect_scheduled_pairs(one_way=False)
    assert set(map(frozenset, one_way_pairs)) == set(map(frozenset, two_way_pairs))
    assert (
        len(set(one_way_pairs))
        == len(one_way_pairs)
        <= (0.56 if n_groups else 0.625) * len(two_way_pairs)
    )


def count_compared_pairs(
    monkeypatch, features: np.ndarray, wanted: cell.MatchCriteria
) -> int:
    """Count the pairs a cell compares, given rows of equally weighted features, rarest first."""
    n_vectors, n_features = features.shape
    vectors = pa.table(
        {
            "item": np.arange(n_vectors),
            "group": np.zeros(n_vectors, int),
            "features": features.tolist(),
            "weights": [[n_features**-0.5] * n_features] * n_vectors,
            "n_passive": np.zeros(n_vectors, int),
            "floor": np.zeros(n_vectors),
        }
    )
    counts = []

    def record_scan_lengths(self, lookups, thresholds, original=cell.Cell.stretches):
        starts, lengths = original(self, lookups, thresholds)
        counts.append(lengths.sum())
        return starts, lengths

    with monkeypatch.context() as patched:
        patched.setattr(cell.Cell, "stretches", record_scan_lengths)
        list(cell.score_cell(vectors, vectors, wanted))
    return sum(counts)


def test_compared_pairs_grow_linearly_despite_a_feature_shared_by_all(monkeypatch):
    def count_comparisons(n_vectors: int) -> int:
        cluster_features = np.arange(n_vectors)[:, None] // 4 * 6 + np.arange(1, 7)
        features = np.column_stack([cluster_features, np.zeros(n_vectors, int)])
        return count_compared_pairs(monkeypatch, features, cell.MatchCriteria(k=3))

    # Each pass scans a cluster's 4 vectors x 6 features and skips the common feature's postings.
    assert [count_comparisons(n) / n for n in (1000, 4000, 16_000)] == [
        2 * 24,
        3 * 24,
        3 * 24,
    ]


def test_approximate_search_compares_far_fewer_pairs(monkeypatch):
    rng = np.random.default_rng(1)
    weights = 1 / np.arange(5, 5005)
    samples = [
        rng.choice(5000, 30, replace=False, p=weights / weights.sum())
        for _ in range(800)
    ]
    features = -np.sort(-np.array(samples))
    exact, approx = (
        count_compared_pairs(monkeypatch, features, cell.MatchCriteria(30, 0, tol))
        for tol in (0, 0.3)
    )
    assert approx < exact / 4
