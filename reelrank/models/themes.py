"""Spherical k-means over full TF-IDF vectors.

Centroids have one dimension per term, so they are stored as a table like the postings and each
iteration is a join. ``pyspark.ml.clustering.KMeans`` would hold them as dense vectors in a single
process.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.scoring import build_ranking_order, comparable
from reelrank.operators.partitioning import hash_bucket, core_count, lookup_join, spread
from reelrank.operators.ranking import first_per_key
from reelrank.operators.similarity.vectors import Vectors
from reelrank.operators.tfidf import TextIndex
from reelrank.sources.storage import materialize, temporary_tables

_MIN_GAIN = 0.04
_MIN_STABLE_FRACTION = 0.95
# Each iteration skips one in this many vectors, so two groups cannot swap clusters indefinitely.
_RESTING = 6
# Bounds task memory: a task holds one dot product per centroid for every vector in its block.
_VECTORS_PER_BLOCK = 250_000


@dataclass(frozen=True)
class Themes:
    """Assignments ``(row_order, cluster_id, cosine)`` and centroids ``(cluster_id, term, weight)``."""

    members: DataFrame
    centres: DataFrame


def fit_themes(index: TextIndex, k: int) -> Themes:
    """Group the documents that have terms into at most ``k`` clusters, keeping duplicates together.

    A sparse vector is always close to a centroid it contributes to, so standard k-means stalls.
    The first phase therefore compares each vector with its own *leave-one-out* centroid, for as
    long as the mean cosine similarity improves. Standard iterations follow until nearly all
    documents are assigned to their nearest centroid.
    """
    vectors = index.vectors
    doc_counts = vectors.members.groupBy(F.col("original").alias("item")).agg(
        F.count("*").alias("n")
    )
    shared_sq_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight * weight
    )
    groups = vectors.distinct.select("item", shared_sq_norm.alias("shared")).join(
        doc_counts, "item"
    )
    initial_assignments = materialize(
        groups.withColumn("cluster_id", hash_bucket(k, "item"))
    )
    with temporary_tables(groups.sparkSession) as retain, _cache_vector_blocks(
        vectors
    ) as blocks:
        state = _refine_until_converged(_Clustering(blocks, initial_assignments, k))
        choices = retain(state.choices)

    assignments = choices.select(
        F.col("item").alias("original"), "cluster_id", "cosine"
    )
    members = vectors.members.join(assignments, "original").select(
        F.col("item").alias("row_order"), "cluster_id", "cosine"
    )
    centroid_weight = F.sum("weight") / F.lit(state.lengths)[F.col("cluster_id")]
    by_cluster_term = index.weights.join(members, "row_order").groupBy(
        "cluster_id", "term"
    )
    return Themes(members, by_cluster_term.agg(centroid_weight.alias("weight")))


def assign_themes(
    texts: DataFrame, index: TextIndex, centroids: DataFrame
) -> DataFrame:
    """Return the nearest cluster as ``(key, cluster_id)`` for each ``(key, text)`` with a known term."""
    key = texts.columns[0]
    terms = index.analyzer.count_terms(texts)
    matched_terms = lookup_join(terms, centroids.join(index.vocabulary, "term"), "term")
    product = F.col("term_count") * F.col("idf") * F.col("weight")
    scores = matched_terms.groupBy(key, "cluster_id").agg(F.sum(product).alias("score"))
    return first_per_key(
        scores, [key], build_ranking_order("score", "cluster_id")
    ).drop("score")


@dataclass(frozen=True, eq=False)
class _VectorBlocks:
    """Vector entries, cached in blocks of whole vectors so that iterations never shuffle them.

    ``postings`` is ``(block, item, features, weights)``, with one partition per block.
    ``terms`` maps each ``features`` value to the ``blocks`` that contain it.
    """

    postings: DataFrame
    terms: DataFrame
    n_blocks: int

    def with_items(self, df: DataFrame) -> DataFrame:
        """Join the postings to ``df`` on ``item``."""
        with_block = df.withColumn("block", hash_bucket(self.n_blocks, "item"))
        return self._join(with_block, "item", "shuffle_hash")

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Join the postings to ``df`` by term, replicating each row only once per matching block."""
        term_blocks = self.terms.join(df.hint("merge"), "features")
        with_block = term_blocks.select(*df.columns, F.explode("blocks").alias("block"))
        return self._join(with_block, "features", "merge")

    def _join(self, df: DataFrame, join_key: str, join_hint: str) -> DataFrame:
        partitioned = df.repartitionById(self.n_blocks, "block")
        return self.postings.join(partitioned.hint(join_hint), ["block", join_key])


@contextmanager
def _cache_vector_blocks(vectors: Vectors) -> Iterator[_VectorBlocks]:
    min_blocks = math.ceil(vectors.size.vectors / _VECTORS_PER_BLOCK)
    n_blocks = max(core_count(vectors.distinct), min_blocks)
    postings = (
        vectors.distinct.withColumn("block", hash_bucket(n_blocks, "item"))
        .repartitionById(n_blocks, "block")
        .select("block", "item", F.inline(F.arrays_zip("features", "weights")))
        .sortWithinPartitions("block", "features")
        .persist()
    )
    term_blocks = spread(postings.select("features", "block").distinct(), "features")
    terms = (
        term_blocks.groupBy("features")
        .agg(F.collect_list("block").alias("blocks"))
        .persist()
    )
    try:
        # Adaptive query execution only uses a cache's partitioning once it is materialized.
        terms.count()
        yield _VectorBlocks(postings, terms, n_blocks)
    finally:
        terms.unpersist()
        postings.unpersist()


@dataclass(frozen=True, eq=False)
class _Clustering:
    """The cluster assignments of the distinct vectors at one iteration.

    ``entries`` holds only terms shared between documents. In ``groups``, each vector represents
    ``n`` documents, and ``shared`` is the contribution of those terms to its squared norm.
    The previous iteration's tables are dropped as their replacements are materialized.
    """

    entries: _VectorBlocks
    groups: DataFrame
    k: int
    old_sums: DataFrame | None = None
    old_choices: DataFrame | None = None

    @cached_property
    def sums(self) -> DataFrame:
        """The total weight of each term in each cluster."""
        totals = self._per_cluster(
            "sum(if(cluster_id = {0}, n * weights, 0)) AS sum_{0}"
        )
        members = self.entries.with_items(self.groups)
        sums = members.groupBy("features").agg(*totals)
        return materialize(sums, replacing=self.old_sums)

    @cached_property
    def lengths(self) -> list[float]:
        """The L2 norm of each cluster's summed vector."""
        unshared = self.groups.select(
            *self._per_cluster("if(cluster_id = {0}, n * (1 - shared), 0)")
        )
        squares = self.sums.select(
            *self._per_cluster("sum_{0} * sum_{0} AS square_{0}")
        )
        totals = (
            squares.union(unshared).agg(*self._per_cluster("sum(square_{0})")).first()
        )
        return [math.sqrt(total or 0.0) for total in totals]

    @property
    def total_cosine(self) -> float:
        """The sum of cosine similarities between documents and their assigned centroids."""
        return sum(self.lengths)

    @cached_property
    def choices(self) -> DataFrame:
        """``groups`` with ``cosine``, the ``nearest`` cluster and ``best_by_others`` added.

        ``best_by_others`` is the best cluster when the current one is scored leave-one-out (LOO).
        """
        dot_products = (
            self.entries.with_terms(self.sums)
            .groupBy("block", "item")
            .agg(F.array(*self._per_cluster("sum(weights * sum_{0})")).alias("dots"))
        )
        n = F.col("n").cast("double")
        current = F.col("cluster_id")
        shared = F.col("shared")
        norms = F.lit(self.lengths)
        dots = F.coalesce("dots", F.array_repeat(F.lit(0.0), self.k))
        loo_dot = dots[current] - n * shared
        loo_sq_norm = (
            norms[current] ** 2 - 2 * n * loo_dot - n * n * shared - n * (1 - shared)
        )
        # A vector in a singleton cluster keeps its assignment.
        loo_cosine = F.when(loo_sq_norm > 0.5, loo_dot / F.sqrt(loo_sq_norm)).otherwise(
            1.0
        )
        cosine = (dots[current] + 1 - shared) / norms[current]
        other_cosines = F.transform(
            dots,
            lambda dot, c: F.when(
                c != current, comparable(F.try_divide(dot, norms[c]))
            ),
        )

        def choose_cluster(current_score: Column) -> Column:
            other_score = F.array_max("elsewhere")
            other_cluster = F.array_position("elsewhere", other_score).cast("int") - 1
            return F.when(
                other_score > comparable(current_score), other_cluster
            ).otherwise(current)

        return materialize(
            self.groups.join(dot_products, "item", "left")
            .withColumn("elsewhere", other_cosines)
            .select(
                *self.groups.columns,
                cosine.alias("cosine"),
                choose_cluster(cosine).alias("nearest"),
                choose_cluster(loo_cosine).alias("best_by_others"),
            ),
            replacing=self.old_choices,
        )

    def move(self, cluster: Column) -> Self:
        """Return a new clustering with each row of :attr:`choices` reassigned to ``cluster``."""
        groups = self.choices.withColumn("cluster_id", cluster).select(
            *self.groups.columns
        )
        return _Clustering(self.entries, groups, self.k, self.sums, self.choices)

    def settled_share(self) -> float:
        """Return the fraction of documents already assigned to their nearest centroid."""
        n_stable = (F.col("nearest") == F.col("cluster_id")).cast("long") * F.col("n")
        fraction = self.choices.agg(F.sum(n_stable) / F.sum("n")).first()[0]
        return 1.0 if fraction is None else fraction

    def _per_cluster(self, sql_template: str) -> list[Column]:
        return [F.expr(sql_template.format(cluster)) for cluster in range(self.k)]


def _refine_until_converged(state: _Clustering) -> _Clustering:
    """Run leave-one-out iterations, then standard k-means iterations, until convergence.

    Both loops terminate because every accepted iteration increases a bounded objective.
    """
    for iteration in count():
        skip = hash_bucket(_RESTING, "item", F.lit(iteration)) == 0
        next_state = state.move(
            F.when(skip, F.col("cluster_id")).otherwise(F.col("best_by_others"))
        )
        if next_state.total_cosine <= state.total_cosine:
            break
        gain = next_state.total_cosine / state.total_cosine - 1
        state = next_state
        if iteration > 0 and gain < _MIN_GAIN:
            break
    while state.settled_share() < _MIN_STABLE_FRACTION:
        next_state = state.move(F.col("nearest"))
        if next_state.total_cosine <= state.total_cosine:
            raise RuntimeError(
                "the clusters stopped improving before the documents had settled"
            )
        state = next_state
    return state
