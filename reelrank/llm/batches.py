"""Apply vectorized transforms to full texts in batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.operators.arrays import chunks
from reelrank.sources.storage import ship_package

BatchTransform = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]

# Target slice size, in text bytes or list elements. Larger rows are never split.
_SLICE_SIZE = 2 << 20


def map_texts(
    docs: DataFrame, text_col: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``transform`` to batches of texts.

    Nulls are passed to ``transform`` as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """
    sanitized = docs.withColumn(text_col, F.make_valid_utf8(text_col))
    return map_column(
        sanitized, text_col, lambda texts: transform(texts.fill_null("")), schema
    )


def map_column(
    df: DataFrame, column: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``transform`` to a string or list ``column``.

    Columns with the same names are replaced. All others pass through, so prune unused ones first.
    """
    added_schema = StructType.fromDDL(schema)
    input_idx = [name.lower() for name in df.columns].index(column.lower())
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_schema.names
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *added_schema]
    )

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, input_idx):
            columns = [
                *(batch[i] for i in passthrough_indices),
                *transform(batch[input_idx]),
            ]
            yield pa.record_batch(columns, output_schema.names)

    ship_package(df.sparkSession)
    positional_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return positional_df.mapInArrow(transform_partition, output_schema)


def iter_batch_slices(
    batches: Iterator[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that each hold a few megabytes of the string or list ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in chunks(get_value_lengths(batch[column]), _SLICE_SIZE)
        )
    # The Python worker outlives this task, and later stages need the executor's memory for the JVM.
    pa.default_memory_pool().release_unused()


def build_row_key(id_col: str, text_col: str) -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the size of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Split the buffer of ``values`` into byte strings at the given element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate all string or binary values into one byte array."""
    single_list = to_list_array(np.array([0, len(values)]), values.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_buffer(), np.uint8)
