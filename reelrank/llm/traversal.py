"""Self-joins over a sorted table partitioned into blocks of bounded size.

Spark runs a dual-tree traversal over block summaries to find the block pairs that may contain an
edge. A task then processes one such pair and emits a spanning forest instead of all of its edges.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.partitioning import spread
from reelrank.sources.storage import materialize, ship_package

_FANOUT = 32


def prune_block_pairs(
    summaries: DataFrame,
    agg_exprs: Sequence[Column],
    may_link: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return ``(left, right)`` summary structs for the block pairs that pass ``may_link``.

    ``summaries`` has one or more rows per zero-based ``block``. ``agg_exprs`` aggregates those
    rows, as well as the children of each internal node. Self-pairs are included, and
    ``left.block <= right.block`` always holds.
    """
    levels = [materialize(summaries.groupBy("block").agg(*agg_exprs))]
    (max_block_id,) = levels[0].agg(F.zeroifnull(F.max("block"))).first()
    parent_id = F.expr(f"block div {_FANOUT}")
    while max_block_id >= _FANOUT:
        levels.append(
            materialize(levels[-1].groupBy(parent_id.alias("block")).agg(*agg_exprs))
        )
        max_block_id //= _FANOUT
    parent_pairs = summaries.sparkSession.range(1, numPartitions=1).select("id", "id")
    for level in reversed(levels):
        nodes = level.select(parent_id, F.struct("*"))
        pairs = (
            parent_pairs.toDF("left_parent", "right_parent")
            .join(nodes.toDF("left_parent", "left"), "left_parent")
            .join(nodes.toDF("right_parent", "right"), "right_parent")
            .filter(F.col("left.block") <= F.col("right.block"))
            .filter(may_link(F.col("left"), F.col("right")))
            .select("left", "right")
        )
        parent_pairs = spread(select_block_ids(pairs), "left", "right")
    return pairs


def select_block_ids(pairs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Replace each summary in the output of :func:`prune_block_pairs` with its block id."""
    return pairs.select(
        F.col("left.block").alias("left"),
        F.col("right.block").alias("right"),
        *extra_cols,
    )


def rows_of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each row for every :func:`select_block_ids` pair that includes its ``block``."""
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return rows.join(materialize(pair_blocks), "block")


def apply_to_block_pairs(
    paired_rows: DataFrame, func: Callable[[pa.Table, int], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block pair's rows from :func:`rows_of_pairs`, sorted by ``place``.

    The second argument to ``func`` is the left block's row count, which is all rows for a self-pair.
    """

    def process_pair(rows: pa.Table) -> pa.Table:
        n_left = pc.sum(pc.equal(rows["block"], rows["left"])).as_py()
        return func(rows.sort_by("place"), n_left)

    ship_package(paired_rows.sparkSession)
    return (
        spread(paired_rows, "left", "right")
        .groupBy("left", "right")
        .applyInArrow(process_pair, schema)
    )
