"""Top-k selection and row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.partitioning import hash_bucket, task_count
from reelrank.sources.storage import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame,
    k: int,
    order_by: Order,
    group_cols: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, globally or per group, with a 1-based ``rank``.

    Each task keeps only ``k`` rows per group before the shuffle, so a skewed group does not land in
    one partition. Spark does this automatically up to a threshold on ``k``; above it, rows are salted.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank, row_number).filter(F.col(rank) <= k)

    if not group_cols:
        return limit_per_group(df.orderBy(*order_by).limit(k))
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *group_cols, hash_bucket(task_count(df), *df.columns))
    return limit_per_group(df, *group_cols)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_k(df, 1, order_by, keys, rank="_place").drop("_place")


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in parallel, by ``order_by`` or in existing order if it is empty.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. They are materialized in between because range boundaries are sampled
    and may change if the plan is re-evaluated.
    """
    partitioned = _materialize_range_partitions(df, order_by)
    # One row per partition, so the window and broadcast are bounded by the partition count.
    sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("n"), F.min("_counter").alias("first")
    )
    rows_before = F.sum("n").over(Window.orderBy("_range")) - F.col("n")
    offsets = sizes.select(
        "_range", (rows_before - F.col("first") + start).alias("_shift")
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_counter") + F.col("_shift")).alias(output_col)
    )


def with_running_total(
    df: DataFrame, order_by: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add the running total of ``amount`` by ``order_by``, excluding the current row.

    Runs in parallel over range partitions, like :func:`number_rows`.
    """
    partitioned = _materialize_range_partitions(df, order_by)
    # One row per partition, so the window and broadcast are bounded by the partition count.
    sums = partitioned.groupBy("_range").agg(F.sum(amount).alias("sum"))
    preceding_total = F.sum("sum").over(Window.orderBy("_range")) - F.col("sum")
    offsets = sums.select("_range", preceding_total.alias("_shift"))
    local_total = (
        F.sum(amount).over(Window.partitionBy("_range").orderBy("_counter")) - amount
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (local_total + F.col("_shift")).alias(output_col)
    )


def _materialize_range_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    position_cols = {
        "_range": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    return materialize(
        (df.orderBy(*order_by) if order_by else df).withColumns(position_cols)
    )
