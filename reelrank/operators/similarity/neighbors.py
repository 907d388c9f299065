"""Nearest-neighbor lists and edge tables. Cosine ties are always broken by smallest item ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.scoring import comparable
from reelrank.operators.partitioning import (
    broadcast_if_small,
    hash_bucket,
    replicate_rows,
    lookup_join,
    salt_for_key,
    spread,
    task_count,
)
from reelrank.operators.ranking import top_k
from reelrank.operators.similarity.cell import MatchCriteria
from reelrank.operators.similarity.routing import (
    DEFAULT_LIMITS,
    PartitionLimits,
    match_vectors,
)
from reelrank.operators.similarity.vectors import Vectors
from reelrank.sources.storage import materialize

_COPIES_PER_PAGE = 100


def search(
    queries: Vectors, targets: Vectors, k: int, limits: PartitionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``(seed, rank, neighbor, cosine)`` for each query's top ``k`` targets.

    Only targets with a positive cosine are included.
    """
    matches = match_vectors(queries, targets, MatchCriteria(k), limits)
    return _explode_matches(
        _collect_top_matches(matches, queries, targets, k), F.col("matches"), k
    )


def find_nearest_neighbors(
    vectors: Vectors,
    k: int,
    min_cosine: float = 0.0,
    limits: PartitionLimits = DEFAULT_LIMITS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return ``(seed, rank, neighbor, cosine)`` for each item's top ``k`` other items.

    Neighbors must have a positive cosine, and those below ``min_cosine`` are pruned from the search.
    Neighbor selection ignores frequent features that add less than ``tolerance`` to a cosine, which
    avoids scanning the longest posting lists.
    """
    matches = match_vectors(
        vectors, vectors, MatchCriteria(k + 1, min_cosine, tolerance), limits
    )
    return _explode_matches(
        _collect_top_matches(matches, vectors, vectors, k + 1),
        _exclude_self_matches(),
        k,
    )


def find_nearest_including_self(
    vectors: Vectors,
    items: DataFrame,
    k: int,
    seeds: DataFrame | None = None,
    limits: PartitionLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return ``(seed, rank, neighbor, cosine)`` for the top ``k`` of each seed's similarity row.

    A row covers all ``items``, including the seed. Items with no shared features or no vector score
    0. Only the ``k`` smallest item IDs can rank with a score of 0, so only those are used as padding.
    ``seeds`` is a single-column DataFrame of distinct items and defaults to all items.
    """
    probes = vectors if seeds is None else vectors.subset(seeds)
    top_matches = _collect_top_matches(
        match_vectors(probes, vectors, MatchCriteria(k), limits), probes, vectors, k
    )
    self_match = F.array(_match_struct(F.col("seed"), F.lit(1.0)))
    related = F.coalesce(
        F.sort_array(F.concat(self_match, _exclude_self_matches())), F.array()
    )
    lowest_ids = (
        items.toDF("item")
        .orderBy("item")
        .limit(k)
        .agg(F.sort_array(F.collect_list("item")))
    )
    unrelated = F.array_except("lowest", "related.neighbor")
    padding = F.transform(unrelated, lambda item: _match_struct(item, F.lit(0.0)))
    seed_matches = (
        spread((items if seeds is None else seeds).toDF("seed"), "seed")
        .join(top_matches.hint("merge"), "seed", "left")
        .withColumns({"related": related, "lowest": lowest_ids.scalar()})
    )
    return _explode_matches(seed_matches, F.concat(F.col("related"), padding), k)


def find_similar_pairs(
    vectors: Vectors, min_cosine: float, limits: PartitionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``(seed, neighbor, cosine)`` for all ordered item pairs that meet ``min_cosine``."""
    one_way = match_vectors(
        vectors, vectors, MatchCriteria(floor=min_cosine, one_way=True), limits
    )
    symmetric = F.array_distinct(
        F.array(F.array("seed", "neighbor"), F.array("neighbor", "seed"))
    )
    endpoints = F.col("ends")
    # A canonical item's self-pair represents any pair of its duplicates.
    pairs = one_way.withColumn("ends", F.explode(symmetric)).select(
        endpoints[0].alias("seed"), endpoints[1].alias("neighbor"), "cosine"
    )
    for id_col in ("seed", "neighbor"):
        pairs = _expand_duplicates(pairs, id_col, vectors)
    diagonal = vectors.members.select("item", "item", F.lit(1.0)).filter(
        F.lit(min_cosine <= 1)
    )
    return pairs.filter(F.col("seed") != F.col("neighbor")).union(diagonal)


def find_spanning_pairs(
    vectors: Vectors, min_cosine: float, limits: PartitionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``(seed, neighbor)`` edges with the same connectivity as :func:`find_similar_pairs`.

    Each duplicate is linked only to its canonical item, and each cell omits pairs that it has
    already connected. A group of n identical or near-identical vectors therefore produces about n
    edges instead of n^2.
    """
    wanted = MatchCriteria(floor=min_cosine, one_way=True, spanning=True)
    pairs = materialize(
        match_vectors(vectors, vectors, wanted, limits).select("seed", "neighbor")
    )
    # Vectors that differ only in unshared features count as duplicates but may not be similar.
    matched_ids = pairs.select(F.col("seed").alias("original")).distinct()
    return pairs.union(
        lookup_join(vectors.copies, matched_ids, "original", "left_semi")
    )


def _expand_duplicates(pairs: DataFrame, id_col: str, vectors: Vectors) -> DataFrame:
    """Repeat each pair for every item in ``id_col``'s duplicate group, salting large groups."""
    n_salts = F.coalesce("pages", F.lit(1))
    hot_keys = (
        vectors.copies.groupBy("original")
        .agg(F.ceil(F.count("*") / _COPIES_PER_PAGE).alias("pages"))
        .filter(n_salts > 1)
    )
    members = lookup_join(vectors.members, hot_keys, "original", "left").select(
        "original",
        salt_for_key(n_salts, "item").alias("page"),
        F.col("item").alias(id_col),
    )
    with_counts = lookup_join(
        pairs.withColumnRenamed(id_col, "original"), hot_keys, "original", "left"
    )
    salted_pairs = spread(
        replicate_rows(n_salts, with_counts, "page"), "original", "page"
    )
    return salted_pairs.join(members.hint("merge"), ["original", "page"]).select(
        *pairs.columns
    )


def _match_struct(neighbor: Column, cosine: Column) -> Column:
    """Build a match struct that sorts by descending cosine, then by neighbor ID."""
    sort_key = F.lit(0.0) - comparable(cosine)
    return F.struct(
        sort_key.alias("order"), neighbor.alias("neighbor"), cosine.alias("cosine")
    )


def _collect_top_matches(
    matches: DataFrame, probes: Vectors, targets: Vectors, k: int
) -> DataFrame:
    """Return each probe item as ``seed`` with a sorted array of its top ``k`` ``matches``."""
    # Duplicates tie with their canonical item, so only the first k of them can rank.
    top_duplicates = materialize(
        top_k(targets.copies, k, ["item"], ["original"])
        .groupBy(F.col("original").alias("neighbor"))
        .agg(F.collect_list("item").alias("copies"))
    )
    neighbor_ids = F.array_append(F.coalesce("copies", F.array()), F.col("neighbor"))
    top_k_expr = F.slice(
        F.sort_array(F.collect_list(_match_struct(F.col("item"), F.col("cosine")))),
        1,
        k,
    )
    top_matches = (
        lookup_join(matches, broadcast_if_small(top_duplicates), "neighbor", "left")
        .select(
            F.col("seed").alias("original"),
            "cosine",
            F.explode(neighbor_ids).alias("item"),
        )
        .groupBy("original")
        .agg(top_k_expr.alias("matches"))
    )
    # Group duplicates into buckets before the join to avoid skew without reshuffling the matches.
    bucket = hash_bucket(task_count(top_matches), "item").alias("page")
    buckets = probes.members.groupBy("original", bucket).agg(
        F.collect_list("item").alias("items")
    )
    return spread(
        buckets.join(top_matches.hint("merge"), "original", "left"), "original", "page"
    ).select(
        F.explode("items").alias("seed"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _exclude_self_matches() -> Column:
    return F.filter("matches", lambda match: match.neighbor != F.col("seed"))


def _explode_matches(df: DataFrame, matches: Column, k: int) -> DataFrame:
    exploded = df.select(
        "seed", F.posexplode(F.slice(matches, 1, k)).alias("place", "match")
    )
    rank = (F.col("place") + 1).alias("rank")
    return exploded.select("seed", rank, "match.neighbor", "match.cosine")
