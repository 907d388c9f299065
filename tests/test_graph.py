"""Test graph algorithms on edge-case topologies."""

import random
from itertools import pairwise

import numpy as np

from reelrank.operators import graph
from tests.helpers import assert_close, create_df, collect_sorted


def create_graph_dfs(spark, nodes, edges):
    return create_df(spark, "node bigint", zip(nodes)), create_df(
        spark, "source bigint, target bigint", edges
    )


def test_connected_components_on_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(11).sample(range(100), 100)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges = [*pairwise(chain), *star, (200, 200), (201, 202), (202, 201)]
    expected = [(node, node // 100 * 100, 100) for node in range(200)]
    expected += [(200, 200, 1), (201, 201, 2), (202, 201, 2), (203, 203, 1)]
    assert (
        collect_sorted(
            graph.connected_components(*create_graph_dfs(spark, range(204), edges))
        )
        == expected
    )


def test_pagerank_redistributes_dangling_node_scores(spark):
    edges = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (3, 4)]
    adjacency = np.zeros((6, 6))
    adjacency[tuple(zip(*edges))] = 1
    in_degrees = adjacency.sum(axis=0).astype(int)
    adjacency[[4, 5]] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(4):
        scores = 0.15 / 6 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranked = graph.pagerank(
        *create_graph_dfs(spark, range(6), edges), iterations=4, damping=0.85
    )
    assert_close(ranked, list(zip(range(6), in_degrees, scores)))


def test_shortest_hops_follows_edge_direction_and_breaks_ties_by_lowest_source(spark):
    edges = [*pairwise(range(10, 18)), (17, 10), (5, 11), (1, 2), (2, 11), (99, 10)]
    expected = [(1, 0, 1), (2, 1, 1), (5, 0, 5), (10, 0, 10)]
    expected += [(node, node - 10, 5) for node in range(11, 18)]
    assert (
        collect_sorted(graph.shortest_hops(*create_graph_dfs(spark, [10, 5, 1], edges)))
        == expected
    )
