"""Match large probe and target sets with a cross join of blocks that are each stored once.

Each task keeps one group of probes in memory and streams the target shards one at a time. A cross
join rereads its inputs instead of replicating them, so disk usage scales with the number of vectors
rather than the number of cells. The task retains each probe's top matches and uses them to raise
its threshold for subsequent shards.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelrank.operators.arrays import top_k_per_group, positions_in_group
from reelrank.operators.blocks import flat_map_packed, pack_groups_by_row, unpack_group
from reelrank.operators.cells import Blocks
from reelrank.operators.partitioning import hash_bucket, core_count
from reelrank.operators.similarity.cell import (
    MATCH_SCHEMA,
    Cell,
    Matches,
    MatchCriteria,
    score_cell,
)
from reelrank.operators.similarity.vectors import Vectors
from reelrank.sources.storage import materialize

_SHARDS_PER_TASK = 512
_NO_MATCHES = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)


def sweep_shards(
    probes: Vectors,
    targets: Vectors,
    wanted: MatchCriteria,
    n_groups: int,
    n_shards: int,
) -> DataFrame:
    """Return ``(seed, neighbor, cosine)`` for the pairs that satisfy ``wanted`` in each task.

    ``n_groups`` and ``n_shards`` are the minimum numbers of probe and target blocks.
    """
    n_cores = core_count(targets.distinct)
    # Tasks are long and similar in duration, so a partial final wave would leave cores idle.
    n_groups += -n_groups % n_cores
    if wanted.one_way or (probes is targets and n_shards >= n_cores):
        n_shards = n_groups
        groups = shards = materialize(_pack_vector_blocks(targets, n_shards))
    else:
        groups = _pack_vector_blocks(probes, n_groups)
        shards = materialize(_pack_vector_blocks(targets, n_shards))
    streamed = shards.toDF("shard", "targets").coalesce(
        math.ceil(n_shards / _SHARDS_PER_TASK)
    )
    buffered = groups.toDF("group", "probes").repartitionById(n_groups, "group")
    # Spark streams the left side of this join and buffers the right.
    cells = streamed.crossJoin(buffered.hint("shuffle_replicate_nl"))
    if wanted.one_way:
        # Alternate which block of each pair is the probe side to balance the load across tasks.
        shard, group = F.col("shard"), F.col("group")
        cells = cells.filter(((shard + group) % 2 == 0) == (shard >= group))
    # Each task has one group, so only its first row needs to send the probes to Python. The low
    # 33 bits of this ID are the row number within the partition.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    cells = cells.withColumn("probes", F.when(is_first_row, F.col("probes")))
    return flat_map_packed(cells, partial(_score_cells, wanted=wanted), MATCH_SCHEMA)


def score_shards(
    probes: pa.Table, shards: Iterator[pa.Table], wanted: MatchCriteria
) -> Blocks:
    """Yield the matches for ``probes`` across all ``shards``, loading one shard at a time."""
    thresholds = np.full(len(probes), float(wanted.floor))
    if not wanted.k:
        for targets in shards:
            yield from score_cell(
                probes.append_column("floor", [thresholds]), targets, wanted
            )
        return
    batches, n_pending = [], 0
    for targets in shards:
        batches.append(
            _match_shard(probes.append_column("floor", [thresholds]), targets, wanted)
        )
        n_pending += len(batches[-1][0])
        # Later shards add few matches, so buffer them instead of re-sorting after every shard.
        if 4 * n_pending >= wanted.k * len(probes):
            batches = [_top_k_matches(batches, wanted.k)]
            n_pending = 0
            rows, _, cosines = batches[0]
            is_kth = positions_in_group(rows) == wanted.k - 1
            thresholds[rows[is_kth]] = cosines[is_kth]
    rows, neighbors, cosines = _top_k_matches(batches, wanted.k)
    yield probes["item"].to_numpy()[rows], neighbors, cosines


def _match_shard(probes: pa.Table, targets: pa.Table, wanted: MatchCriteria) -> Matches:
    """Return a shard's matches as one batch; per-block batches would accumulate even when empty."""
    batches = Cell(probes, targets, wanted).matches()
    rows, target, cosine = map(np.concatenate, zip(_NO_MATCHES, *batches))
    return rows, targets["item"].to_numpy()[target], cosine


def _top_k_matches(batches: list[Matches], k: int) -> Matches:
    rows, neighbors, cosines = map(np.concatenate, zip(*batches))
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    neighbors = neighbors[order]
    cosines = cosines[order]
    top_indices = top_k_per_group(rows, cosines, neighbors, k)
    return rows[top_indices], neighbors[top_indices], cosines[top_indices]


def _score_cells(cells: Iterator[Row], wanted: MatchCriteria) -> Blocks:
    for _, group_cells in groupby(cells, lambda cell: cell.group):
        first_cell = next(group_cells)
        shards = (
            unpack_group(cell.targets) for cell in chain([first_cell], group_cells)
        )
        yield from score_shards(unpack_group(first_cell.probes), shards, wanted)


def _pack_vector_blocks(vectors: Vectors, n_blocks: int) -> DataFrame:
    """Pack the vectors into ``n_blocks`` rows of ``(group, vectors)``, one per partition."""
    group = hash_bucket(n_blocks, "item").alias("group")
    bucketed = vectors.distinct.select(
        group, "item", "features", "weights", "n_passive"
    )
    return pack_groups_by_row(bucketed, n_blocks, "vectors")
