"""Partitioning and join helpers for handling data skew and parallelizing small inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHUFFLE_PARTITION_CONFIGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_MAX_BROADCAST_BYTES = 48 << 20
# Estimated hash table footprint of a row with a few numeric columns.
_ROW_BYTES = 96


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to ``lookup_df``, which has few rows per join key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime, and otherwise
    splits the skewed partitions of ``fact_df``. It cannot split them next to an aggregate or window
    on the join key, so ``lookup_df`` is rebalanced in a separate shuffle first.
    """
    return fact_df.join(lookup_df.hint("rebalance"), on, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of numbers, strings and numeric arrays if small.

    AQE would only detect this after shuffling the other side, which is expensive when that side
    holds full texts. Larger tables fall back to a shuffle join.
    """
    sizes = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    sizes += [
        8 * F.array_size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    row_bytes = sum(map(F.zeroifnull, sizes), F.lit(_ROW_BYTES))
    (total_bytes,) = df.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return F.broadcast(df) if total_bytes <= _MAX_BROADCAST_BYTES else df


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def task_count(df: DataFrame) -> int:
    """Return the number of tasks for a compute-heavy stage, regardless of input size."""
    partition_counts = (
        df.sparkSession.conf.get(key, None) for key in _SHUFFLE_PARTITION_CONFIGS
    )
    return max(core_count(df), *(int(count or 1) for count in partition_counts))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` before a step that explodes rows or is expensive per row."""
    return df.repartition(task_count(df), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a table scan only if it has fewer partitions than the cluster has cores."""
    cores = core_count(df)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a bucket in ``[0, n_buckets)``, deterministically across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def salt_for_key(n_salts: Column, key: str) -> Column:
    """Hash ``key`` to a salt from 1 to ``n_salts``."""
    return F.pmod(F.xxhash64(key), n_salts) + 1


def replicate_rows(
    n_copies: Column, df: DataFrame, output_col: str, stride: int = 4096
) -> DataFrame:
    """Replicate each row, numbering the copies from 1 to ``n_copies`` in ``output_col``.

    Explodes in chunks to avoid building one large array. Use with :func:`salt_for_key` on the
    other side to salt a join.
    """
    chunk_start = F.col("_first")
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), n_copies, F.lit(stride)))
    )
    copy_numbers = F.sequence(chunk_start, F.least(chunk_start + stride - 1, n_copies))
    return chunks.withColumn(output_col, F.explode(copy_numbers)).drop("_first")
