"""Deduplicated sparse unit vectors."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.partitioning import broadcast_if_small, lookup_join
from reelrank.sources.storage import materialize, write_table


@dataclass(frozen=True, eq=False)
class Vectors:
    """Items and their vectors, deduplicated so that each distinct vector is compared only once.

    ``members`` maps every ``item`` to its canonical item, ``original``: the smallest item ID with
    the same vector. ``distinct`` has one row per canonical item: ``item``, the parallel arrays
    ``features``, ``weights`` and ``frequencies`` with the rarest feature first, and ``n_passive``,
    the number of trailing passive features.
    """

    distinct: DataFrame
    members: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Read vectors written by :meth:`save`."""
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in ("vectors", "members"))
        )

    def save(self, folder: str) -> Self:
        """Write the vectors under ``folder`` and return an instance backed by the saved tables."""
        distinct = write_table(self.distinct, f"{folder}/vectors")
        return Vectors(distinct, write_table(self.members, f"{folder}/members"))

    @cached_property
    def size(self) -> Row:
        """The number of distinct ``vectors`` and their total number of ``entries``."""
        n_entries = F.coalesce(F.sum(F.size("weights")), F.lit(0))
        return self.distinct.agg(
            F.count("*").alias("vectors"), n_entries.alias("entries")
        ).first()

    @property
    def copies(self) -> DataFrame:
        """The duplicate members, excluding the canonical item of each group."""
        return self.members.filter(F.col("item") != F.col("original"))

    def subset(self, items: DataFrame) -> Self:
        """Filter to the members listed in the single-column DataFrame ``items``."""
        members = self.members.join(items.toDF("item"), "item", "left_semi")
        canonical_ids = members.select(F.col("original").alias("item")).distinct()
        return Vectors(self.distinct.join(canonical_ids, "item", "left_semi"), members)


def pack_vectors(postings: DataFrame, normalize: bool = True) -> Vectors:
    """Pack ``(item, feature, weight, frequency)`` rows with positive weights into unit vectors.

    ``frequency`` is the number of searchable items that contain the feature. An optional ``passive``
    column marks features that contribute to a pair's cosine but do not generate candidate pairs.

    A null ``feature`` represents a feature that no other item shares. It only contributes to the
    vector's norm, so otherwise identical items become duplicates. Set ``normalize=False`` if the
    postings already come from unit vectors.
    """
    is_passive = F.col("passive") if "passive" in postings.columns else F.lit(False)
    entry = F.struct(is_passive.alias("passive"), "frequency", "feature", "weight")
    entries = F.sort_array(F.collect_list(F.when(F.col("feature").isNotNull(), entry)))
    # Sum in sorted order so that identical items get bit-identical norms.
    squares = F.sort_array(F.collect_list(F.col("weight") * F.col("weight")))
    norm = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    fingerprint = F.struct(
        F.xxhash64("features", "weights"), F.xxhash64("weights", "features")
    )
    packed = materialize(
        postings.groupBy("item")
        .agg(
            entries.alias("entries"),
            (norm if normalize else F.lit(1.0)).alias("length"),
        )
        .select(
            "item",
            F.col("entries.feature").alias("features"),
            F.transform("entries.weight", lambda w: w / F.col("length")).alias(
                "weights"
            ),
            F.col("entries.frequency").alias("frequencies"),
            F.size(F.array_remove("entries.passive", False)).alias("n_passive"),
        )
        .withColumn("fingerprint", fingerprint)
    )
    canonical_ids = packed.groupBy("fingerprint").agg(F.min("item").alias("original"))
    members = materialize(
        lookup_join(packed, canonical_ids, "fingerprint").select("item", "original")
    )
    all_vectors = Vectors(packed.drop("fingerprint"), members)
    duplicate_ids = broadcast_if_small(all_vectors.copies.select("item"))
    return Vectors(
        all_vectors.distinct.join(duplicate_ids, "item", "left_anti"), members
    )
