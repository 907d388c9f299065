"""Content-based sharding of targets and shard pruning for probes.

Each target is stored entirely in one shard, so a pair's cosine is computed locally. Similar targets
are co-located, which confines their shared features to a few shards. An index of the maximum weight
per feature and shard gives an upper bound on a probe's score there, so pruning never drops a match.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.arrays import TIE_MARGIN
from reelrank.operators.partitioning import lookup_join, spread
from reelrank.operators.ranking import with_running_total, top_k
from reelrank.operators.similarity.vectors import Vectors
from reelrank.sources.storage import materialize

# Approximate number of candidates scored per requested match to estimate a probe's threshold.
_CANDIDATES_PER_MATCH = 8
# Skip a probe's most frequent features while their norm is below this fraction of its threshold.
_MAX_UNINDEXED_FRACTION = 0.25


@dataclass(frozen=True, eq=False)
class Shards:
    """``count`` shards of ``targets``; ``homes`` maps each canonical ``item`` to its ``shard``."""

    targets: Vectors
    homes: DataFrame
    count: int

    @classmethod
    def by_content(cls, targets: Vectors, count: int) -> Self:
        """Sort the targets by cluster and range-partition them into equally sized shards.

        Clusters are sorted by their most frequent feature, which separates languages and topics,
        then by maximum weight, so that a few high-weight clusters do not inflate every shard's
        bounds. A cluster that is too large for one shard is split at the usual shard boundaries.
        """
        last_active = (
            F.get(name, _n_active() - 1).alias(name)
            for name in ("frequencies", "features")
        )
        members = targets.distinct.select(
            "item",
            F.size("weights").alias("size"),
            F.struct(*last_active).alias("subject"),
            F.array_max("weights").alias("peak"),
        )
        members = materialize(
            members.join(_cluster_by_label_propagation(targets), "item")
        )
        sort_key = F.struct(F.max("subject"), F.max("peak")).alias("file")
        keyed = lookup_join(
            members.drop("subject"), members.groupBy("family").agg(sort_key), "family"
        )
        with_offsets = with_running_total(
            keyed, ["file", "family", "item"], F.col("size"), "before"
        )
        shard = F.expr(f"int(before::decimal(20) * {count} div {targets.size.entries})")
        return cls(targets, with_offsets.select("item", shard.alias("shard")), count)

    def visits(
        self, probes: Vectors, thresholds: DataFrame, tolerance: float = 0.0
    ) -> DataFrame:
        """Return ``(item, floor, shards)`` with the shards where each probe may meet its threshold.

        A probe's score is bounded by the dot product of its weights and the shard's maximum weights.
        Features that are passive or too low-weight to look up add at most their norm, ``rest``.
        """
        shard_index = (
            _postings(
                self.targets.distinct.join(self.homes, "item"), _n_active(), "shard"
            )
            .groupBy("feature", "shard")
            .agg(F.max("weight").alias("best"))
            .groupBy("feature")
            .agg(F.collect_list(F.struct("shard", "best")).alias("holders"))
            .select("feature", "holders.shard", "holders.best")
        )
        split = _split_unindexed_suffix(
            F.greatest(_MAX_UNINDEXED_FRACTION * F.col("floor"), F.lit(tolerance))
        )
        split_probes = probes.distinct.join(thresholds, "item").select(
            "*", F.inline(F.array(split))
        )
        joined = lookup_join(
            _postings(split_probes, F.col("n_listed"), "floor", "rest"),
            shard_index,
            "feature",
        )
        # Shuffle each feature's shards as two arrays and explode them only for the aggregation.
        return (
            spread(joined.drop("feature"), "item")
            .select(
                "item",
                "floor",
                "rest",
                "weight",
                F.inline(F.arrays_zip("shard", "best")),
            )
            .groupBy("item", "floor", "rest", "shard")
            .agg(F.sum(F.col("weight") * F.col("best")).alias("gain"))
            .filter(F.col("gain") + F.col("rest") >= F.col("floor") - TIE_MARGIN)
            .groupBy("item", "floor")
            .agg(F.collect_list("shard").alias("shards"))
        )


def estimate_lower_bounds(probes: Vectors, targets: Vectors, k: int) -> DataFrame:
    """Return ``(item, floor)`` with a lower bound on each probe's k-th best cosine, if found.

    Each probe is scored against the ``k`` highest-weight targets (the champion list) of each of its
    rarest features. A partial score never exceeds the cosine, so the k-th best is a valid lower
    bound. This takes a fixed number of pairs per probe and does not search any shard.
    """

    def add_feature(acc: Column, frequency: Column) -> Column:
        n_features, n_pairs = acc[0], acc[1]
        updated = F.array(
            n_features + 1, n_pairs + F.least(frequency, F.lit(k)).cast("int")
        )
        return F.when(n_pairs < _CANDIDATES_PER_MATCH * k, updated).otherwise(acc)

    n_rare = F.aggregate(
        F.slice("frequencies", 1, _n_active()), F.lit([0, 0]), add_feature
    )[0]
    postings = _postings(targets.distinct, _n_active())
    top_postings = top_k(postings, k, [F.desc("weight"), "item"], ["feature"]).drop(
        "rank"
    )
    top_postings = top_postings.toDF("target", "feature", "best")
    joined = lookup_join(_postings(probes.distinct, n_rare), top_postings, "feature")
    score = F.sum(F.col("weight") * F.col("best")).alias("gain")
    kth_score = F.get(F.sort_array(F.collect_list("gain"), asc=False), k - 1).alias(
        "floor"
    )
    return (
        spread(joined, "item")
        .groupBy("item", "target")
        .agg(score)
        .groupBy("item")
        .agg(kth_score)
    )


def _cluster_by_label_propagation(vectors: Vectors) -> DataFrame:
    """Return ``(item, family)`` cluster labels from one round of label propagation.

    Each vector is initially labeled with its highest-weight feature. Each feature then takes the
    label with the largest total weight, and each vector takes the label that accounts for most of
    its squared norm. Further rounds would reassign few vectors. A vector with no active features
    cannot match anything and gets no label.
    """

    def select_top_label(votes: DataFrame, key: str, vote_weight: Column) -> DataFrame:
        totals = votes.groupBy(key, "family").agg(F.sum(vote_weight).alias("total"))
        return top_k(totals, 1, [F.desc("total"), "family"], [key]).select(
            key, "family"
        )

    top_feature = F.array_max(
        F.slice(F.arrays_zip("weights", "features"), 1, _n_active())
    ).features
    postings = _postings(
        vectors.distinct.withColumn("family", top_feature), _n_active(), "family"
    )
    weight = F.col("weight")
    votes = lookup_join(
        postings.drop("family"),
        select_top_label(postings, "feature", weight),
        "feature",
    )
    return select_top_label(spread(votes, "item"), "item", weight * weight)


def _split_unindexed_suffix(max_norm: Column) -> Column:
    """Return ``(n_listed, rest)``: the size of the indexed prefix and the norm of the suffix.

    The suffix is the longest one that is entirely passive or has a norm below ``max_norm``.
    """

    def extend_suffix(acc: Column, pos: Column) -> Column:
        norm = F.hypot(acc.rest, F.get("weights", pos))
        can_extend = (acc.n_listed == pos + 1) & (
            (pos >= _n_active()) | (norm < max_norm)
        )
        return F.when(
            can_extend, F.struct(pos.alias("n_listed"), norm.alias("rest"))
        ).otherwise(acc)

    size = F.size("weights")
    initial = F.struct(size.alias("n_listed"), F.lit(0.0).alias("rest"))
    return F.aggregate(F.sequence(size, F.lit(0), F.lit(-1)), initial, extend_suffix)


def _postings(vectors: DataFrame, n_entries: Column, *extra_cols: str) -> DataFrame:
    """Explode each vector's first ``n_entries`` into ``(item, *extra_cols, feature, weight)``."""
    entries = F.slice(F.arrays_zip("features", "weights"), 1, n_entries)
    return vectors.select(
        "item", *extra_cols, F.inline(entries).alias("feature", "weight")
    )


def _n_active() -> Column:
    return F.size("weights") - F.col("n_passive")
