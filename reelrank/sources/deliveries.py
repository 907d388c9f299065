"""Parse and audit CSV exports of the catalog and link tables.

An export is a file or a ``(file_id, content)`` row. Each has its own header, but Spark's CSV source
binds columns by position, so this module maps each record's fields using its own file's header.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.binding import evaluate_once
from reelrank.functions.parsing import safe_int, safe_number, truncated_number
from reelrank.operators.partitioning import broadcast_if_small
from reelrank.sources.csv_files import CsvFiles
from reelrank.sources.schemas import CATALOG_COLUMNS
from reelrank.sources.storage import list_dir, materialize, temporary_tables

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

LINK_COLUMNS = ("movieId", "imdbId", "tmdbId")

_QUOTED = r'"(?:[^"]++|"")*+"'
# A non-empty record extends to the first line break outside a quoted field.
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z|\A\ufeff){_FIELD}(?:,{_FIELD})*+"


def parse_catalog_files(files_df: DataFrame) -> DataFrame:
    """Parse each record into ``file_id``, ``record_no`` and the catalog columns as strings."""
    return parse_csv_contents(files_df, list(CATALOG_COLUMNS))


def parse_link_files(files_df: DataFrame) -> DataFrame:
    """Parse each record into ``file_id``, ``record_no`` and the three ids as integers."""
    return parse_csv_contents(files_df, LINK_COLUMNS).select(
        "file_id", "record_no", *_parse_link_ids()
    )


def parse_csv_contents(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV contents with headers into numbered records with ``columns`` as strings.

    Missing columns and the missing fields of a short record are null. All other fields are dropped,
    regardless of their number. The files are scanned once.
    """
    column_indices = _column_indices(F.regexp_extract("content", _RECORD, 0), columns)
    # Repartition the records so that a large file is not parsed by a single task.
    records = (
        _split_numbered_records(files_df, column_indices)
        .filter(F.col("record_no") > 0)
        .repartition("file_id", "record_no")
        .withColumn("values", _extract_values(F.col("line"), F.col("places")))
    )
    return records.select(
        "file_id", F.col("record_no").cast("long"), *_alias_values(columns)
    )


def read_csv_files(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings from CSV files with headers, adding each record's ``row_order``.

    Fields are parsed as in :func:`parse_csv_contents`, and files of any size can be split across
    tasks. A file with CR-only line endings is rejected, since it would be read as one long header.
    """
    files, line = CsvFiles(spark, path), F.col("line")
    has_bare_cr = F.regexp_replace(line, _QUOTED, "").contains("\r").alias("runs_on")
    headers = materialize(
        files.headers().select("file", _column_indices(line, columns), has_bare_cr)
    )
    if invalid_header := headers.filter("runs_on").first():
        raise ValueError(f"the lines of {invalid_header.file} end without a line feed")
    records = files.records().join(broadcast_if_small(headers), "file")
    values = _extract_values(line, F.col("places"))
    return records.withColumn("values", values).select(
        "row_order", *_alias_values(columns)
    )


def audit_csv_contents(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report what :func:`parse_csv_contents` pads with nulls or drops for each ``file_id``.

    ``n_records`` counts the records, ``n_short`` and ``n_long`` those with fewer and more fields
    than the header, and ``n_multiline`` those with a quoted line break. ``missing_columns`` and
    ``extra_columns`` are the sorted differences between the header and ``columns``. An empty file
    reports every column as missing.
    """
    return _audit_records(_split_numbered_records(files_df), columns)


def audit_csv_files(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Return the :func:`audit_csv_contents` report for each non-empty ``file`` at ``path``."""
    files = CsvFiles(spark, path)
    headers = files.headers().select("file", F.lit(0).alias("record_no"), "line")
    records = files.records().select("file", F.col("row_order") + 1, "line")
    return _audit_records(headers.union(records), columns)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV file or directory with the ``movies_metadata`` schema."""
    converters = {
        "string": lambda text: text,
        "double": safe_number,
        "bigint": truncated_number,
    }
    typed_columns = {
        name: converters[data_type](F.col(name))
        for name, data_type in CATALOG_COLUMNS.items()
    }
    return read_csv_files(spark, path, list(CATALOG_COLUMNS)).withColumns(typed_columns)


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Read a links CSV file or directory with the link table schema."""
    links = read_csv_files(spark, path, LINK_COLUMNS).select(*_parse_link_ids())
    return links.withColumn("tmdb_id", F.col("tmdb_id").cast("double"))


def import_csv_files(spark: SparkSession, csv_dir: str, data_dir: str) -> None:
    """Create new input tables from ``movies_metadata.csv`` and ``links_small.csv``.

    Stop words come from ``stop_words.txt`` (one per line), falling back to Spark's English list.
    """
    if "stop_words.txt" in list_dir(spark, csv_dir):
        stop_words = spark.read.text(f"{csv_dir}/stop_words.txt").select(
            F.lower(F.trim("value"))
        )
    else:
        default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
        stop_words = spark.range(1).select(F.explode(F.lit(default_stop_words)))
    for name, reader in {
        "movies_metadata": read_catalog,
        "links_small": read_links,
    }.items():
        with temporary_tables(spark):
            reader(spark, f"{csv_dir}/{name}.csv").write.parquet(
                f"{data_dir}/{name}.parquet"
            )
    stop_words.toDF("word").distinct().write.parquet(f"{data_dir}/stop_words.parquet")


def _split_numbered_records(files_df: DataFrame, *file_columns: Column) -> DataFrame:
    """Return ``(file_id, *file_columns, record_no, line)`` per record, including the header.

    An empty file yields one row with null ``record_no`` and ``line``.
    """
    lines = F.regexp_extract_all("content", F.lit(_RECORD), 0).alias("lines")
    split_df = files_df.select("file_id", *file_columns, lines)
    return split_df.select(
        *split_df.columns[:-1], F.posexplode_outer("lines").alias("record_no", "line")
    )


def _audit_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute audit metrics, pre-aggregating by file and field count to avoid shuffling records."""
    file_key = lines.columns[0]
    line = F.col("line")
    header_names = F.col("names")
    n_fields = F.col("width")
    is_record = F.col("record_no") > 0
    expected_names = F.lit(list(columns)).cast("array<string>")
    counts_by_width = lines.groupBy(
        file_key, F.array_size(_split_raw_fields(line)).alias("width")
    ).agg(
        F.count_if(is_record).alias("n"),
        F.count_if(is_record & line.contains("\n")).alias("n_multiline"),
        F.collect_list(F.when(~is_record, line)).alias("headers"),
    )
    header = F.max(F.get("headers", 0)).over(Window.partitionBy(file_key))
    parsed_header = F.coalesce(
        F.transform(_split_raw_fields(F.col("header")), _unquote), F.array()
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        counts_by_width.withColumn("header", header)
        .withColumn("names", parsed_header)
        .groupBy(file_key, header_names)
        .agg(
            F.sum("n").alias("n_records"),
            count_records_where(n_fields < F.size(header_names)).alias("n_short"),
            count_records_where(n_fields > F.size(header_names)).alias("n_long"),
            F.sum("n_multiline").alias("n_multiline"),
            F.sort_array(F.array_except(expected_names, header_names)).alias(
                "missing_columns"
            ),
            F.sort_array(F.array_except(header_names, expected_names)).alias(
                "extra_columns"
            ),
        )
        .drop("names")
    )


def _split_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _column_indices(header: Column, columns: Sequence[str]) -> Column:
    """Return the index of each column in ``header`` (-1 if missing), aliased as ``places``."""

    def find_indices(header_names: Column) -> Column:
        return F.array(
            *(
                (F.array_position(header_names, name) - 1).cast("int")
                for name in columns
            )
        )

    return evaluate_once(
        F.transform(_split_raw_fields(header), _unquote), find_indices
    ).alias("places")


def _extract_values(line: Column, column_indices: Column) -> Column:
    selected_fields = evaluate_once(
        _split_raw_fields(line),
        lambda fields: F.transform(column_indices, lambda index: F.get(fields, index)),
    )
    return F.transform(F.transform(selected_fields, _unquote), _nullify_missing)


def _alias_values(columns: Sequence[str]) -> list[Column]:
    return [F.col("values")[index].alias(name) for index, name in enumerate(columns)]


def _parse_link_ids() -> list[Column]:
    return [
        safe_int(F.col("movieId")).alias("movie_id"),
        safe_int(F.col("imdbId")).alias("imdb_id"),
        truncated_number(F.col("tmdbId")).alias("tmdb_id"),
    ]


def _nullify_missing(field: Column) -> Column:
    return F.when(~field.isin(*NULL_MARKERS), field)
