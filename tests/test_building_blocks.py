"""Test ranking, quantiles and skew handling."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators import arrays
from reelrank.operators.partitioning import replicate_rows, lookup_join
from reelrank.operators.quantiles import exact_quantiles
from reelrank.operators.ranking import number_rows, top_k
from tests.helpers import configured, create_df, get_physical_plan, collect_sorted


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_with_skewed_group(spark, k):
    df = spark.range(6000).select(
        F.least(F.col("id") % 9, F.lit(2)).alias("group"), "id"
    )
    expected = []
    for group in range(3):
        descending_ids = [n for n in range(5999, -1, -1) if min(n % 9, 2) == group]
        expected += [(group, n, rank) for rank, n in enumerate(descending_ids[:k], 1)]
    assert collect_sorted(top_k(df, k, [F.desc("id")], ["group"])) == sorted(expected)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("group", F.col("id") % 2), 3, ["id"], ["group"]
    )
    assert "3, Partial" in get_physical_plan(top_df)


def test_rows_are_numbered_across_range_partitions(spark):
    values = random.Random(1).sample(range(-(10**12), 10**12), 3000)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = number_rows(
            create_df(spark, "value bigint", zip(values)), [F.desc("value")], "n", 0
        )
    assert collect_sorted(numbered.select("n", "value")) == list(
        enumerate(sorted(values, reverse=True))
    )


@pytest.mark.parametrize("accuracy", [20, 20_000])
def test_quantiles_are_exact_with_and_without_bracketing(spark, accuracy):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.lognormal(0, 5, 3001),
        "tied": rng.integers(0, 4, 500).astype(float),
        "just bracketed": rng.normal(size=21),
        "single": np.array([-4.0]),
    }
    probabilities = {"low": 0.0, "odd": 0.123, "median": 0.5, "high": 0.95, "top": 1.0}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(
        spark, "name string, value double", rows + [("none", None)]
    ).repartition(5)

    grouped = exact_quantiles(df, "value", probabilities, ["name"], accuracy=accuracy)
    actual = {name: quantiles for name, *quantiles in grouped.collect()}
    assert actual.pop("none") == [None] * len(probabilities)
    assert actual == {
        name: pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-12
        )
        for name, values in groups.items()
    }
    overall = np.quantile(
        np.concatenate(list(groups.values())), list(probabilities.values())
    )
    ungrouped = exact_quantiles(df, "value", probabilities, accuracy=accuracy)
    assert list(ungrouped.first()) == pytest.approx(overall)


def test_replicate_rows(spark):
    replicated = replicate_rows(
        F.col("last"),
        create_df(spark, "last bigint", [(1,), (3,), (7,)]),
        "n",
        stride=3,
    )
    assert collect_sorted(replicated) == [
        (n_copies, n + 1) for n_copies in (1, 3, 7) for n in range(n_copies)
    ]


def test_lookup_join_splits_skewed_key_between_aggregations(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    join_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    facts = spark.range(50_000, numPartitions=8).select("id", join_key)
    with configured(spark, skew_join_conf):
        joined = lookup_join(facts, facts.groupBy("key").count(), "key")
        totals = joined.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
        assert len(totals.collect()) == 5000
        assert "skew=true" in get_physical_plan(totals)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.sampled_from([1, 5, 640, 2500]), st.integers(1, 40), st.integers(2, 999))
def test_array_top_k_matches_full_sort(n_items, k, n_levels):
    rng = np.random.default_rng(n_levels)
    exact = rng.integers(-1, n_levels, n_items) / n_levels
    noisy = exact + rng.uniform(-1e-16, 1e-16, n_items)
    items = rng.permutation(n_items)

    def get_expected_top_k(mask: np.ndarray) -> list[int]:
        return sorted(np.flatnonzero(mask), key=lambda i: (-exact[i], items[i]))[:k]

    for threshold in (-np.inf, 1e-9, 0.7071):
        assert set(arrays.top_k_in_row(noisy, threshold, items, k)) == set(
            get_expected_top_k(exact > threshold)
        )
    groups = np.sort(rng.choice([1, 2, 7], n_items))
    expected = [
        index for group in (1, 2, 7) for index in get_expected_top_k(groups == group)
    ]
    assert list(arrays.top_k_per_group(groups, noisy, items, k)) == expected
