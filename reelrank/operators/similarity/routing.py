"""Partition probes and targets into cells of bounded size.

When there are few probes or both sides are small, vectors are replicated across a grid of cells.
Replication grows with the product of the input sizes, so large inputs are joined without it (see
``sweep``). Optionally, each probe is instead routed to the shards that may contain a match (see
``shards``). A probe never searches a shard twice, and a one-way search schedules only one triangle
of the similarity matrix.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.scoring import build_ranking_order
from reelrank.operators.cells import map_cogrouped_cells
from reelrank.operators.partitioning import (
    hash_bucket,
    core_count,
    replicate_rows,
    lookup_join,
    task_count,
)
from reelrank.operators.ranking import top_k
from reelrank.operators.similarity.cell import MATCH_SCHEMA, MatchCriteria, score_cell
from reelrank.operators.similarity.shards import Shards, estimate_lower_bounds
from reelrank.operators.similarity.sweep import sweep_shards
from reelrank.operators.similarity.vectors import Vectors
from reelrank.sources.storage import materialize, temporary_tables


@dataclass(frozen=True)
class PartitionLimits:
    """Size limits that control partitioning. They never affect the result of an exact search."""

    cell_entries: int = 400_000
    """Number of vector entries a task holds per side, at about 100 bytes each."""
    unrouted_shards: int | None = None
    """Route probes when the shard count exceeds this. Intended for well-separated clusters: routing
    replicates a probe to every candidate shard, and for free text nearly all shards qualify."""
    least_probes: int = 256
    """Minimum number of probes needed to amortize building a cell's inverted index."""

    @property
    def probe_entries(self) -> int:
        """Number of probe entries a task holds when probes are replicated to their cells."""
        return self.cell_entries // 3

    def shards_for(self, n_entries: int) -> int:
        """Return the number of shards needed for ``n_entries`` target entries (at least one)."""
        return max(1, math.ceil(n_entries / self.cell_entries))


DEFAULT_LIMITS = PartitionLimits()


@dataclass(frozen=True)
class Schedule:
    """Assignment of probes (``visitors``) and targets (``residents``) to a ``cell`` and ``group``.

    Probes also carry their score threshold in ``floor``. In a one-way search, a pair is scheduled
    in both directions only if both vectors are in the same group.
    """

    visitors: DataFrame
    residents: DataFrame
    n_cells: int

    def matches(self, wanted: MatchCriteria) -> DataFrame:
        """Score each cell and return the pairs that satisfy ``wanted``."""
        columns = ("cell", "group", "item", "features", "weights", "n_passive")
        probes = self.visitors.select(*columns, "floor")
        targets = self.residents.select(*columns)
        n_tasks = min(self.n_cells, task_count(probes))
        return map_cogrouped_cells(
            probes, targets, partial(score_cell, wanted=wanted), MATCH_SCHEMA, n_tasks
        )


def match_vectors(
    probes: Vectors, targets: Vectors, wanted: MatchCriteria, limits: PartitionLimits
) -> DataFrame:
    """Return ``(seed, neighbor, cosine)`` for pairs of canonical items that satisfy ``wanted``.

    If a probe's shards are split across several tasks, each task contributes its own top ``k``.
    """
    n_shards = limits.shards_for(targets.size.entries)

    def run_schedule(schedule: Schedule) -> DataFrame:
        matches = schedule.matches(wanted)
        if wanted.k is None or n_shards == 1:
            return matches
        return top_k(
            matches, wanted.k, build_ranking_order("cosine", "neighbor"), ["seed"]
        ).drop("rank")

    if limits.unrouted_shards is not None and n_shards > limits.unrouted_shards:
        with temporary_tables(targets.distinct.sparkSession) as persist_result:
            shards = Shards.by_content(targets, n_shards)
            return persist_result(run_schedule(routed(probes, shards, wanted, limits)))
    # A task also buffers its probes' matches, which outnumber the entries of short probes.
    buffer_size = max(probes.size.entries, probes.size.vectors * (wanted.k or 0))
    n_groups = min(limits.shards_for(buffer_size), probes.size.vectors)
    if buffer_size <= limits.probe_entries or n_groups == n_shards == 1:
        return run_schedule(build_grid_schedule(probes, targets, wanted, limits))
    return sweep_shards(probes, targets, wanted, n_groups, n_shards)


def build_grid_schedule(
    probes: Vectors, targets: Vectors, wanted: MatchCriteria, limits: PartitionLimits
) -> Schedule:
    """Hash-partition the probes into groups and create one cell per group and target shard.

    In a one-way search the groups form a ring, and each is compared only with itself and the next
    half of the ring. This halves the multiplications, the posting lists and the shuffle.
    """
    # Targets are replicated per group, so add groups only as needed to keep the cores busy.
    cores_per_shard = core_count(probes.distinct) // limits.shards_for(
        targets.size.entries
    )
    n_groups = max(
        1,
        math.ceil(probes.size.entries / limits.probe_entries),
        min(cores_per_shard, probes.size.vectors // limits.least_probes),
    )
    n_replicas = n_groups // 2 + 1 if wanted.one_way else n_groups
    n_shards = limits.shards_for(targets.size.entries * n_replicas // n_groups)
    group, offset = F.col("group"), F.col("seats_on")
    # The constant decorrelates the shard hash from the group hash.
    first_cell = hash_bucket(n_shards, "item", F.lit(1)) * n_groups
    # Opposite groups on the ring would be compared twice, so only the later one is a target.
    is_needed = (2 * offset != n_groups) | (group >= offset) | F.lit(not wanted.one_way)
    probe_rows = (
        probes.distinct.withColumn("group", hash_bucket(n_groups, "item"))
        .withColumn("shard", _explode_range(n_shards))
        .withColumns(
            {"cell": F.col("shard") * n_groups + group, "floor": _min_threshold(wanted)}
        )
    )
    target_rows = (
        targets.distinct.withColumn("group", hash_bucket(n_groups, "item"))
        .withColumn("seats_on", _explode_range(n_replicas))
        .filter(is_needed)
        .withColumn("cell", first_cell + F.pmod(group - offset, F.lit(n_groups)))
    )
    return Schedule(probe_rows, target_rows, n_shards * n_groups)


def routed(
    probes: Vectors, shards: Shards, wanted: MatchCriteria, limits: PartitionLimits
) -> Schedule:
    """Build a schedule that gives each shard enough cells for the probes routed to it.

    In a one-way search the shards act as groups, and a probe skips shards numbered below its own.
    """
    thresholds = probes.distinct.select("item", _min_threshold(wanted).alias("floor"))
    if wanted.k:
        thresholds = thresholds.union(
            estimate_lower_bounds(probes, shards.targets, wanted.k)
        )
        thresholds = thresholds.groupBy("item").agg(F.max("floor").alias("floor"))
    routes = shards.visits(probes, thresholds, wanted.tolerance).withColumn(
        "group", F.lit(-1)
    )
    if wanted.one_way:
        routes = routes.drop("group").join(shards.homes.toDF("item", "group"), "item")
    routed_probes = materialize(
        probes.distinct.drop("frequencies").join(routes, "item")
    )
    routed_probes = routed_probes.withColumn("shard", F.explode("shards")).filter(
        "shard >= group"
    )
    # The unpartitioned window is safe because it has only one row per shard.
    cell_ranges = materialize(
        routed_probes.groupBy("shard")
        .agg(F.ceil(F.sum(F.size("weights")) / limits.probe_entries).alias("cells"))
        .withColumn("end", F.sum("cells").over(Window.orderBy("shard")))
    )
    (n_cells,) = cell_ranges.agg(F.coalesce(F.max("end"), F.lit(1))).first()
    n_replicas = F.col("cells")
    cell = (F.col("end") - F.col("copy")).cast("int")
    probe_rows = lookup_join(routed_probes, cell_ranges, "shard").withColumn(
        "copy", hash_bucket(n_replicas, "item") + 1
    )
    replicas = replicate_rows(n_replicas, cell_ranges, "copy").withColumnRenamed(
        "shard", "group"
    )
    sharded_targets = shards.targets.distinct.join(
        shards.homes.toDF("item", "group"), "item"
    )
    target_rows = lookup_join(sharded_targets, replicas, "group")
    return Schedule(
        probe_rows.withColumn("cell", cell),
        target_rows.withColumn("cell", cell),
        n_cells,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _min_threshold(wanted: MatchCriteria) -> Column:
    return F.lit(float(wanted.floor))
