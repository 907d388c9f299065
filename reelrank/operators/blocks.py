"""Serialize groups into one row each, and join them by rescanning instead of shuffling copies."""

from collections.abc import Callable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.operators.arrays import coalesce_blocks
from reelrank.operators.cells import Blocks
from reelrank.sources.storage import ship_package

_VALUES_PER_LIST = 10_000
_ROWS_PER_BATCH = 500


def pack_groups(df: DataFrame, n_groups: int, output_col: str) -> DataFrame:
    """Serialize each group into one ``(group, output_col)`` row in its own partition.

    ``group`` values must be less than ``n_groups``.
    """

    def pack(group: pa.Table) -> pa.Table:
        return pa.table(
            {"group": group["group"][:1], output_col: [_serialize_group(group)]}
        )

    groups = df.repartitionById(n_groups, "group").groupBy("group")
    return groups.applyInArrow(pack, f"group int, {output_col} binary")


def pack_groups_by_row(df: DataFrame, n_groups: int, output_col: str) -> DataFrame:
    """Pack a few large rows like :func:`pack_groups`, in the Python workers of :func:`map_packed`.

    Spark starts separate workers for Arrow UDFs, and those hold on to their memory while idle.
    """
    schema = to_arrow_schema(df.schema)

    def pack(partition: Iterator[Row]) -> Iterator[tuple]:
        for group, rows in groupby(partition, lambda row: row.group):
            chunks = batched(rows, _ROWS_PER_BATCH)
            batches = (
                pa.record_batch(list(zip(*chunk)), schema=schema) for chunk in chunks
            )
            yield group, _serialize_group(pa.Table.from_batches(batches))

    return map_packed(
        df.repartitionById(n_groups, "group"), pack, f"group int, {output_col} binary"
    )


def unpack_group(payload: bytes) -> pa.Table:
    """Deserialize a group produced by :func:`pack_groups`."""
    return pa.ipc.open_stream(pa.py_buffer(payload)).read_all()


def stream_join(
    buffered: DataFrame, streamed: DataFrame, on: str | None = None
) -> DataFrame:
    """Join without a shuffle by scanning ``streamed`` once per partition of ``buffered``."""
    # Spark streams the left side of this join and buffers the right.
    return streamed.coalesce(1).join(buffered.hint("shuffle_replicate_nl"), on, "inner")


def map_packed(
    df: DataFrame, func: Callable[[Iterator[Row]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition of a DataFrame with large rows."""
    ship_package(df.sparkSession)
    # RDD rows reach Python one at a time, whereas an Arrow batch would hold many in memory.
    result_rdd = df.rdd.mapPartitions(func)
    return df.sparkSession.createDataFrame(result_rdd, schema, verifySchema=False)


def flat_map_packed(
    df: DataFrame, func: Callable[[Iterator[Row]], Blocks], schema: str
) -> DataFrame:
    """Apply :func:`map_packed` with a ``func`` that yields columnar blocks matching ``schema``."""

    def to_list_rows(partition: Iterator[Row]) -> Iterator[tuple[list, ...]]:
        # PySpark grows its batch size while rows are small, then buffers just as many large rows.
        for block in coalesce_blocks(func(partition), _VALUES_PER_LIST):
            for start in range(0, len(block[0]), _VALUES_PER_LIST):
                yield tuple(
                    column[start : start + _VALUES_PER_LIST].tolist()
                    for column in block
                )

    fields = StructType.fromDDL(schema)
    list_schema = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
    )
    return map_packed(df, to_list_rows, list_schema).select(
        F.inline(F.arrays_zip(*fields.names))
    )


def _serialize_group(group: pa.Table) -> bytes:
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, group.schema) as writer:
        writer.write_table(group.combine_chunks())
    return stream.getvalue().to_pybytes()
