"""Split CSV files into records in parallel, with support for multiline quoted fields.

Spark splits a file into byte ranges, and a task cannot know whether its first line starts inside a
quoted field. Each task therefore parses its lines from both initial quote states and tracks which
record each line belongs to in either case. The actual state is then resolved from the ranges' end
states, using a table with one row per range. Only the lines of multiline records are shuffled.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.partitioning import broadcast_if_small
from reelrank.sources.storage import materialize, ship_package

# An opening quote is only recognized at the start of a field; embedded quotes are doubled.
_QUOTED = r'"(?:[^"]|"")*'
_ENDS_IN_QUOTES = rf'^(?:(?:{_QUOTED}")?(?:[^",][^,]*)?,)*{_QUOTED}$'
_BLANK_LINES = ("", "\r")

_PARSE_STATE_COLUMNS = ("if_outside", "if_inside")
_PARSE_STATE_SCHEMA = "struct<n_records: long, is_whole: boolean, ends_inside: boolean>"


class CsvFiles:
    """Reader for the CSV records in the file, directory or glob at ``path``, in file name order.

    A record ends at an unquoted LF or CRLF. Empty lines and byte-order marks are skipped. A file
    that ends inside a quoted field raises ``ValueError``, since its remaining records would
    otherwise be parsed as part of that field.

    Files are read once. Their lines are materialized because another scan may use different splits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.lines = materialize(_read_lines_with_parse_states(spark, path))
        self.ranges = materialize(_resolve_range_states(self.lines))
        end_states = self.ranges.groupBy("file").agg(
            F.max_by("ends_inside", "start").alias("is_open")
        )
        if unclosed := end_states.filter("is_open").first():
            raise ValueError(f"{unclosed.file} ends inside a quoted field")

    def headers(self) -> DataFrame:
        """Return ``(file, line)`` for the first record of each non-empty file."""
        (max_offset,) = (
            self.ranges.filter(F.col("n_before") <= 1).agg(F.max("start")).first()
        )
        leading_records = self._records(self.lines.filter(F.col("start") <= max_offset))
        return leading_records.filter(F.col("record_no") == 0).select("file", "line")

    def records(self) -> DataFrame:
        """Return ``(file, row_order, line)`` for data records, numbered consecutively from 0."""
        data_records = self._records(self.lines).filter(F.col("record_no") > 0)
        row_order = F.col("first_row") + F.col("record_no") - 1
        return data_records.select("file", row_order.alias("row_order"), "line")

    def _records(self, lines: DataFrame) -> DataFrame:
        start_states = self.ranges.select(
            "range", "starts_inside", "n_before", "first_row"
        )
        state = _select_parse_state()
        line = F.col("line")
        record_key = ("file", "first_row", "record_no")
        numbered_lines = lines.join(
            broadcast_if_small(start_states), "range"
        ).withColumn("record_no", F.col("n_before") + state.n_records - 1)
        single_line = numbered_lines.filter(
            state.is_whole & ~line.isin(*_BLANK_LINES)
        ).select(*record_key, line)
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", line))).line
        multiline = (
            numbered_lines.filter(~state.is_whole)
            .groupBy(*record_key)
            .agg(F.array_join(sorted_lines, "\n"))
        )
        stripped_line = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        return single_line.union(multiline).withColumn("line", stripped_line)


def _read_lines_with_parse_states(spark: SparkSession, path: str) -> DataFrame:
    file = F.col("_metadata.file_path")
    start = F.col("_metadata.file_block_start")
    lines = spark.read.text(path, lineSep="\n").select(
        file.alias("file"),
        start.alias("start"),
        F.xxhash64(file, start).alias("range"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    ship_package(spark)
    state_ddl = ", ".join(
        f"{name} {_PARSE_STATE_SCHEMA}" for name in _PARSE_STATE_COLUMNS
    )
    return lines.mapInArrow(_track_quote_state, f"{lines.schema.toDDL()}, {state_ddl}")


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append both parse state columns to a task's lines, which arrive in order within each range."""
    current_range, states = None, []
    for batch in batches:
        range_ids = batch["range"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(range_ids)) + 1, len(range_ids)]
        ):
            if range_ids[start] != current_range:
                current_range, states = range_ids[start], [
                    _ParseState(False),
                    _ParseState(True),
                ]
            rows = batch[start:end]
            lines = rows["line"].view(pa.binary())
            line_variants = lines, pc.binary_replace_slice(lines, 0, 0, '"')
            end_states = [
                pc.match_substring_regex(variant, _ENDS_IN_QUOTES)
                for variant in line_variants
            ]
            transitions = np.column_stack(end_states).tolist()
            is_blank = np.array(pc.is_in(lines, pa.array(_BLANK_LINES, pa.binary())))
            state_columns = [state.follow(transitions, is_blank) for state in states]
            yield pa.record_batch(
                [*rows.columns, *state_columns],
                [*rows.column_names, *_PARSE_STATE_COLUMNS],
            )


class _ParseState:
    """Parser state for a byte range: whether a quote is open and how many records have started."""

    def __init__(self, is_inside: bool):
        self.is_inside, self.n_records = is_inside, 0

    def follow(
        self, transitions: list[list[bool]], is_blank: np.ndarray
    ) -> pa.StructArray:
        """Advance the parser and return its state after each line.

        Each transition holds two flags: whether the line ends inside quotes if it starts outside
        them, and whether it does if it starts inside them.
        """
        in_quotes = np.array(
            [
                *accumulate(
                    transitions,
                    lambda state, transition: transition[state],
                    initial=self.is_inside,
                )
            ]
        )
        n_records = self.n_records + np.cumsum(~in_quotes[:-1] & ~is_blank)
        self.is_inside, self.n_records = bool(in_quotes[-1]), n_records[-1]
        fields = [n_records, ~in_quotes[:-1] & ~in_quotes[1:], in_quotes[1:]]
        return pa.StructArray.from_arrays(
            fields, ["n_records", "is_whole", "ends_inside"]
        )


def _resolve_range_states(lines: DataFrame) -> DataFrame:
    """Resolve each range's start and end quote states and count the records that precede it.

    A range either ends in a fixed state regardless of how it starts, or it preserves or flips the
    incoming state. The windows operate on just one row per range.
    """
    final_states = (
        F.max_by(name, "line_no").alias(name) for name in _PARSE_STATE_COLUMNS
    )
    end_if_outside, end_if_inside = (
        F.col(name).ends_inside for name in _PARSE_STATE_COLUMNS
    )
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("start")
    is_flipped = F.col("is_flipped")
    fixed_state = F.when(end_if_outside == end_if_inside, end_if_outside != is_flipped)
    last_fixed_state = F.coalesce(
        F.last(fixed_state, ignorenulls=True).over(running_window), F.lit(False)
    )
    n_records = _select_parse_state().n_records
    n_rows = n_records - ((F.col("n_before") == 0) & (n_records > 0)).cast("int")
    n_cumulative_rows, n_file_rows = (
        F.sum(n_rows).over(window) for window in (Window.orderBy("file"), file_window)
    )
    return (
        lines.groupBy("file", "start", "range")
        .agg(*final_states)
        .withColumn(
            "is_flipped",
            F.count_if(end_if_outside & ~end_if_inside).over(running_window) % 2 == 1,
        )
        .withColumn("ends_inside", last_fixed_state != is_flipped)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(running_window)
        )
        .withColumn("n_before", F.sum(n_records).over(running_window) - n_records)
        .withColumn("first_row", n_cumulative_rows - n_file_rows)
    )


def _select_parse_state() -> Column:
    return F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
