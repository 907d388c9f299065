"""Graph algorithms over a ``node`` table and a ``(source, target)`` edge table.

Each algorithm iterates with joins and aggregations, never collects adjacency lists, and checkpoints
its state to shared storage, so that losing an executor costs at most a few iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.partitioning import lookup_join
from reelrank.sources.storage import materialize

_CHECKPOINT_INTERVAL = 5


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's minimum node.

    Alternating large-star and small-star steps (Kiveris et al., SoCC 2014) turn every component
    into a star centred on its root. Even a long chain converges in about log n steps.
    """
    high, low = F.col("high"), F.col("low")
    endpoints = (
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    links = materialize(edges.select(*endpoints).filter(high != low).distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), replacing=links)
    return links.toDF("node", "root")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)``, labelling each component with its minimum node."""
    labelled = nodes.join(find_component_roots(edges), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count("*").alias("size"))
    return lookup_join(labelled, sizes, "component").select("node", "component", "size")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``(node, in_degree, score)`` after a fixed number of PageRank iterations.

    Scores start uniform. Dangling nodes (no outgoing edges) distribute theirs evenly to all nodes.
    """
    edges = materialize(edges)
    n_nodes = max(nodes.count(), 1)
    out_degrees = edges.groupBy("source").agg(F.count("*").alias("degree"))
    # Each dangling node gets one edge to a null node, whose inflow is the mass to redistribute.
    weights = lookup_join(edges, out_degrees, "source").select(
        "source", "target", 1 / F.col("degree")
    )
    transitions = materialize(
        nodes.join(weights.toDF("node", "target", "share"), "node", "left").fillna(
            {"share": 1.0}
        )
    )
    has_dangling = not transitions.filter(F.col("target").isNull()).isEmpty()
    # A node's score is the base score common to all nodes plus its damped inflow.
    base_score = 1 / n_nodes
    damped_inflow = damping * F.coalesce("inflow", F.lit(0.0))
    inflow = checkpoint = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
    for iteration in range(1, iterations + 1):
        inflow = (
            transitions.join(inflow.hint("shuffle_hash"), "node", "left")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum((base_score + damped_inflow) * F.col("share")).alias("inflow"))
        )
        if has_dangling or iteration % _CHECKPOINT_INTERVAL == 0:
            inflow = checkpoint = materialize(inflow, replacing=checkpoint)
        dangling_mass = (
            inflow.filter(F.col("node").isNull()).first().inflow
            if has_dangling
            else 0.0
        )
        base_score = (1 - damping + damping * dangling_mass) / n_nodes
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("in_degree")
    )
    return (
        nodes.join(in_degrees, "node", "left")
        .join(inflow, "node", "left")
        .fillna({"in_degree": 0})
        .select("node", "in_degree", (base_score + damped_inflow).alias("score"))
    )


def shortest_hops(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, hops, origin)`` for every node reachable from ``sources``, at any depth.

    ``origin`` is the nearest source; ties go to the smallest node.
    """
    edges = materialize(edges)
    frontier = materialize(
        sources.select("node", F.lit(0), "node").toDF("node", "hops", "origin")
    )
    visited = checkpoint = frontier
    for hops in count(1):
        frontier = materialize(
            edges.join(frontier.withColumnRenamed("node", "source"), "source")
            .groupBy(F.col("target").alias("node"))
            .agg(F.lit(hops).alias("hops"), F.min("origin").alias("origin"))
            .join(visited, "node", "left_anti")
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if hops % _CHECKPOINT_INTERVAL == 0:
            visited = checkpoint = materialize(visited, replacing=checkpoint)


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbors(edges).toDF("low", "lowest"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbors(edges), "high")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
