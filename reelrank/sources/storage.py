"""Manage result and intermediate Parquet tables on shared storage."""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache, partial
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHIP_PACKAGE_LOCK = Lock()
_SCOPED_SCRATCH_DIR: ContextVar[str | None] = ContextVar("block_folder", default=None)
_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``rows`` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(rows: DataFrame, path: str, column: str) -> DataFrame:
    """Write a table with one partition directory per value of a string ``column``.

    Directory names combine a short ASCII slug with a hash of the value; the original value stays in
    the data files. This avoids invalid names, name normalization and case-insensitive collisions.
    """
    slug = F.left(F.regexp_replace(column, "[^A-Za-z0-9]+", "-"), F.lit(60))
    partition_name = F.concat_ws("-", slug, F.hex(F.xxhash64(column)))
    return write_table(rows.withColumn("folder", partition_name), path, "folder").drop(
        "folder"
    )


def write_sorted(rows: DataFrame, path: str, *sort_keys: str) -> DataFrame:
    """Write a table with each file sorted by ``sort_keys``, so lookups skip most row groups."""
    return write_table(rows.sortWithinPartitions(*sort_keys), path)


def write_single_row(spark: SparkSession, path: str, **values) -> DataFrame:
    """Write a single-row table, such as a model's scalar parameters."""
    columns = (F.lit(value).alias(name) for name, value in values.items())
    return write_table(spark.range(1, numPartitions=1).select(*columns), path)


def write_if_absent(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building it first unless an earlier run committed it."""
    return (
        spark.read.parquet(path)
        if is_committed(spark, path)
        else write_table(build(), path)
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Check ``path`` for the ``_SUCCESS`` marker, which Spark writes after the last data file."""
    file_system, marker = _get_filesystem_and_path(
        spark.sparkContext, f"{path}/_SUCCESS"
    )
    return file_system.exists(marker)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its URI (see :func:`qualify_path`)."""
    file_system, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and host Spark would assume, for use outside the JVM."""
    file_system, hadoop_path = _get_filesystem_and_path(spark.sparkContext, path)
    return file_system.makeQualified(hadoop_path).toString()


def materialize(
    rows: DataFrame, replacing: DataFrame | None = None, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing a table to the scratch directory.

    Unlike a cache, the table survives executor loss and gives the optimizer its actual size.
    ``replacing`` is a previous iteration's state that is no longer needed after the write. It is
    deleted only if this function created it.
    """
    return _write_scratch(
        _current_scratch_dir(rows.sparkSession), rows, replacing, compression
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete the scratch tables created inside a ``with`` block on exit.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    parent_dir = _current_scratch_dir(spark)
    scoped_dir = new_scratch_dir(spark)
    token = _SCOPED_SCRATCH_DIR.set(scoped_dir)
    try:
        yield partial(_write_scratch, parent_dir)
    finally:
        _SCOPED_SCRATCH_DIR.reset(token)
        _remove_scratch(spark, scoped_dir)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark can remove unused shuffle files before its next periodic cleanup."""
    spark.sparkContext._jvm.System.gc()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory."""
    return str(output_dir) if output_dir else new_scratch_dir(spark)


def new_scratch_dir(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    It lasts as long as the enclosing :func:`temporary_tables` block, or else the application.
    """
    return _unique_path(_current_scratch_dir(spark))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set a checkpoint directory, if unset, so Spark's iterative algorithms can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_unique_path(_default_scratch_dir(spark)))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, even on executors where it is not installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    archive_name = f"{package_dir.name}-tasks.zip"
    with _SHIP_PACKAGE_LOCK:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if not package_dir.is_dir() or any(
            file.endswith(archive_name) for file in context.listFiles
        ):
            return
        file_system, path = _get_filesystem_and_path(
            context, f"{_unique_path(_default_scratch_dir(spark))}/{archive_name}"
        )
        with closing(file_system.create(path)) as stream:
            stream.write(_zip_package(package_dir))
        context.addPyFile(file_system.makeQualified(path).toString())


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()


def _write_scratch(
    folder: str,
    rows: DataFrame,
    replacing: DataFrame | None = None,
    compression: str | None = None,
) -> DataFrame:
    path = _unique_path(folder)
    table = write_table(rows, path, compression=compression)
    _SCRATCH_PATHS[table] = path
    if replacing in _SCRATCH_PATHS:
        _remove_scratch(rows.sparkSession, _SCRATCH_PATHS.pop(replacing))
    return table


def _remove_scratch(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(
        spark.sparkContext, scratch_path
    )
    file_system.delete(hadoop_path, True)


def _unique_path(folder: str) -> str:
    return f"{folder}/{uuid4().hex}"


def _current_scratch_dir(spark: SparkSession) -> str:
    return _SCOPED_SCRATCH_DIR.get() or _default_scratch_dir(spark)


def _default_scratch_dir(spark: SparkSession) -> str:
    return _create_application_dir(spark.sparkContext, _scratch_root_dir(spark))


@cache
def _create_application_dir(context: SparkContext, shared_folder: str) -> str:
    """Create a subdirectory for this application. Cleanup never deletes anything outside it."""
    path = f"{shared_folder}/reelrank-{uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(context, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _scratch_root_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_filesystem_and_path(context: SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path
