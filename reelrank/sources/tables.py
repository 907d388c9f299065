"""Read input tables, each a Parquet file or directory at ``<data_dir>/<table_name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.schemas import TABLES, check_schema, to_ddl

MAX_STOP_WORDS = 50_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and validate its schema."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    check_schema(df, table_name)
    return df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a directory, whereas a glob may also match a single file.
    return reader.parquet(f"{data_dir}/{table_name}.{{parquet}}")


def fingerprint(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Hash the tables' file metadata into one row for change detection, without reading content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([f"{data_dir}/{name}.parquet" for name in table_names])
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files")
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the sorted stop words, enforcing a size limit as they become query plan literals."""
    rows = read_table(spark, data_dir, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop_words holds more than {MAX_STOP_WORDS} words")
    return tuple(sorted(row.word for row in rows))
