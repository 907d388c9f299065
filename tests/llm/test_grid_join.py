"""Tests that the grid order join matches all-pairs cosine similarity and prunes distant blocks."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelrank.llm import grid_join
from tests.llm.helpers import find_connected_components, lowest, table

SCHEMA = "vec_id long, embedding array<double>, node int, vector string"


def brute_force_neighbor_stats(rows: list[tuple], min_cosine: float) -> Counter:
    unit_vectors = {}
    for i, (_, vector) in enumerate(rows):
        values = np.array(vector or [], float)
        if np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            unit_vectors[i] = values / np.linalg.norm(values)
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = [
        lowest(rows[i][0] for i in group)
        for group in find_connected_components(len(rows), edges)
    ]
    return Counter(
        (
            vec_id,
            degrees[i],
            component_ids[i],
            vec_id is not None and vec_id == component_ids[i],
        )
        for i, (vec_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize("block_rows", [17, 600])
def test_neighbor_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(7)
    arc = [
        [np.cos(angle), np.sin(angle), 0, 0, 0, 0, 0, 0]
        for angle in np.arange(0, 5, 0.4)
    ]
    cluster = rng.normal(size=8) + rng.normal(scale=0.15, size=(150, 8))
    vectors = [
        *rng.normal(size=(600, 8)).tolist(),
        *arc,
        *cluster.tolist(),
        *[[1.0] * 8] * 120,
    ]
    vectors += [
        None,
        [],
        [0.0] * 8,
        [0.0] * 8,
        [None] + [1.0] * 7,
        [np.nan] * 8,
        [np.inf] + [1.0] * 7,
    ]
    vectors += [[1e300] * 8, [1e-300] * 8, [1.0] * 7, [2.0] * 7, [1.0] * 9, [-1.0] * 8]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[0], (None, vectors[1]), (None, None), (rows[2][0], vectors[3])]
    result = grid_join.find_near_duplicate_vectors(
        table(spark, SCHEMA, rows), 0.9, 4, block_rows
    )
    assert Counter(map(tuple, result.collect())) == brute_force_neighbor_stats(
        rows, 0.9
    )


def test_prunes_most_block_pairs_for_low_rank_data(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(4000, 3)) @ rng.normal(size=(3, 32)) + rng.normal(
        0, 0.01, (4000, 32)
    )
    vectors = table(spark, "vector array<double>", zip(points.tolist()))
    grid = grid_join.fit_grid(vectors, 0.98, axes=4)
    n_pairs = grid_join.find_candidate_block_pairs(
        grid_join.assign_grid_blocks(vectors, grid, 40), grid
    ).count()
    assert 100 <= n_pairs < 0.2 * (100 * 101 / 2)


def test_prunes_distant_intervals_within_block():
    positions = np.column_stack([np.zeros(8192), np.linspace(0, 16, 8192)])
    candidates = list(
        grid_join.find_candidate_intervals(positions, 0.5, range(8192), range(8192))
    )
    assert {(b.start - a.start) // 512 for a, b in candidates} == {0, 1} and len(
        candidates
    ) == 16 + 15


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [0.0])]])
def test_no_valid_vectors(spark, rows):
    result = grid_join.find_near_duplicate_vectors(table(spark, SCHEMA, rows))
    assert Counter(map(tuple, result.collect())) == brute_force_neighbor_stats(
        rows, 0.9
    )
