"""Apply vectorized functions to cells: bounded cogroups of rows from two DataFrames."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.operators.arrays import coalesce_blocks
from reelrank.sources.storage import ship_package

Blocks = Iterator[Sequence[np.ndarray]]

_ROWS_PER_BATCH = 50_000


def map_cogrouped_cells(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], Blocks],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Apply ``func`` to the left and right rows of each ``cell`` present on both sides.

    ``func`` yields columnar blocks matching ``schema``, which are streamed out of the task. The
    caller must bound the cell size. Cells are assigned round-robin to ``n_partitions`` partitions,
    since hash partitioning a few large cells would cause skew. Columns present on both sides must
    have the same type.
    """
    output_columns = StructType.fromDDL(schema).names
    left_columns = left.columns
    right_columns = right.columns

    def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches)
        left_table = cell.select(left_columns).filter(cell["_is_left"])
        right_table = cell.select(right_columns).filter(pc.invert(cell["_is_left"]))
        if left_table.num_rows and right_table.num_rows:
            for block in coalesce_blocks(
                func(left_table, right_table), _ROWS_PER_BATCH
            ):
                yield pa.record_batch(block, output_columns)

    ship_package(left.sparkSession)
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False)), allowMissingColumns=True
    )
    # Spark's Arrow conversion is quadratic in consecutive null arrays, so send empty ones instead.
    array_columns = [
        name for name, data_type in combined.dtypes if data_type.startswith("array")
    ]
    return (
        combined.withColumns(
            {name: F.coalesce(name, F.array()) for name in array_columns}
        )
        .repartitionById(n_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(process_cell, schema)
    )
