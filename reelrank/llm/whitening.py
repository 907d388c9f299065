"""PCA whitening of embeddings using MLlib's distributed block matrices.

The centred vectors are indexed and split into row blocks that form a tall matrix X. The scatter
matrix is X^T X. Only that square matrix, whose size depends solely on the embedding dimension, is
decomposed on the driver. Multiplying X by the whitening matrix then projects all rows.

MLlib computes each tile of a product in one task, which receives all input blocks for that tile.
The scatter matrix of a tall matrix is a single tile, so one task would receive every row. To avoid
this skew, the blocks are spread across *lanes*, block columns that are otherwise empty. This
preserves the sums and turns both products into a square grid of tiles with a few blocks each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelrank.llm.batches import to_list_array
from reelrank.operators.arrays import flat
from reelrank.operators.partitioning import core_count
from reelrank.operators.ranking import number_rows
from reelrank.sources.storage import ship_package, temporary_tables

# Maximum number of values per block, and approximate number of block pairs multiplied per task.
BLOCK_VALUES, _BLOCKS_PER_TILE = 1 << 19, 8
# Variance below this fraction of the largest is rounding noise, which whitening would amplify.
_MIN_VARIANCE = 1e-13

# These types are widened to double only when a block is built, which halves the shuffle size.
_NARROW_TYPES = ("array<float>", "array<int>", "array<smallint>", "array<tinyint>")

_BLOCK_SCHEMA = StructType().add("block", "integer").add("matrix", MatrixUDT())


@dataclass(frozen=True)
class Moments:
    """The count, element-wise ``sums`` and population ``covariance`` of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return self.sums / max(self.n, 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted model: training ``moments`` and unit principal ``axes`` by descending variance."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix applied to centred rows, with one column per component."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_finite_vector(vector: Column) -> Column:
    """Return whether ``vector`` is non-null and has no null, NaN or infinite elements."""
    is_finite = F.forall(vector.cast("array<double>"), lambda x: F.abs(x) < math.inf)
    return F.coalesce(is_finite, F.lit(False))


def vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of ``vector``, for steps that only compare vectors for equality."""
    return F.struct(
        *(F.xxhash64(F.lit(field), vector).alias(field) for field in ("high", "low"))
    )


def fit_whitening(
    df: DataFrame,
    n_components: int | None = None,
    block_values: int = BLOCK_VALUES,
    vector_col: str = "embedding",
) -> Whitening:
    """Fit the top ``n_components`` (all by default) on the distinct vectors in ``df``.

    Vectors are deduplicated so that duplicates do not bias the axes. Null, empty and non-finite
    vectors are excluded, as are those that do not have the most common length. Other columns are
    ignored.

    Zero-variance directions are dropped, so an empty table or a single vector yields no
    components. Each axis is signed so that its largest-magnitude element is positive. Axes with
    equal variance form an arbitrary basis of their subspace.
    """
    vectors_df = _select_finite_vectors(df, vector_col).distinct()
    moments = measure(vectors_df, block_values)
    variances, axes = (np.flip(part, -1) for part in np.linalg.eigh(moments.covariance))
    selected = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[
        :n_components
    ]
    signs = np.where(axes.max(axis=0, initial=0) >= -axes.min(axis=0, initial=0), 1, -1)
    return Whitening(moments, (axes * signs)[:, selected], variances[selected])


def whiten(
    df: DataFrame,
    model: Whitening,
    block_values: int = BLOCK_VALUES,
    vector_col: str = "embedding",
    drop_vectors: bool = False,
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each axis and scaled to unit variance.

    An existing column of that name is replaced. All rows are preserved, including duplicates, and
    empty input gives empty output. Vectors that are null, non-finite or do not match the model's
    dimension map to null. If the model has no components, valid vectors map to an empty array.

    Set ``drop_vectors`` to omit ``vector_col`` from the result and save one shuffle of the vectors.
    """
    dimension, n_components = model.axes.shape
    is_valid = is_finite_vector(F.col(vector_col)) & (F.size(vector_col) == dimension)
    flagged_df = df.select(is_valid.alias("fits"), F.struct("*").alias("given"))
    input_row = F.col("given")
    passthrough_cols = df.drop("whitened", *[vector_col] * drop_vectors).columns
    vector = (
        input_row[vector_col].cast(_resolve_vector_type(df, vector_col)).alias("vector")
    )
    passthrough = F.struct(
        *(input_row[name].alias(name) for name in passthrough_cols)
    ).alias("carried")
    whitened = F.when(F.col("fits"), F.col("product")).alias("whitened")
    with temporary_tables(df.sparkSession) as materialize_result:
        indexed_df = number_rows(flagged_df, [], "row", start=0)
        vectors_df = indexed_df.filter("fits").select("row", vector)
        (n_rows,) = vectors_df.agg(F.max("row") + 1).first()
        if n_components and n_rows:
            blocks = RowBlocks(vectors_df, n_rows, model.moments.mean, block_values)
            projected_df = blocks.times(model.matrix)
        else:
            projected_df = vectors_df.select(
                "row", F.array().cast("array<double>").alias("product")
            )
        passthrough_df = indexed_df.select("row", "fits", passthrough)
        return materialize_result(
            passthrough_df.join(projected_df, "row", "left").select(
                "carried.*", whitened
            )
        )


def compute_whitening_error(
    whitened_df: DataFrame,
    block_values: int = BLOCK_VALUES,
    vector_col: str = "embedding",
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    The covariance is recomputed from the output of :func:`whiten`, deduplicated by input vector.
    A value near 0 validates the fit; on new data it measures drift. Returns 0 if there are no
    valid vectors. If the vectors were dropped, ``vector_col`` may name their :func:`vector_digest`.
    """
    digests_df = whitened_df.select(
        vector_digest(F.col(vector_col)).alias("digest"), "whitened"
    )
    deduplicated_df = digests_df.dropDuplicates(["digest"])
    covariance = measure(
        _select_finite_vectors(deduplicated_df, "whitened"), block_values
    ).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def measure(vectors_df: DataFrame, block_values: int = BLOCK_VALUES) -> Moments:
    """Compute the moments of a finite ``vector`` column, over rows with the most common length."""
    size = F.size("vector")
    with temporary_tables(vectors_df.sparkSession):
        indexed_df = number_rows(vectors_df.filter(size > 0), [], "row", start=0)
        size_counts_df = indexed_df.groupBy(size).agg(F.count("*"), F.max("row") + 1)
        most_common = (
            size_counts_df.toDF("size", "n", "end").orderBy(F.desc("n"), "size").first()
        )
        if most_common is None:
            return Moments(0, np.zeros(0), np.zeros((0, 0)))
        indexed_df = indexed_df.filter(size == most_common.size)
        sums = _sum_arrays(indexed_df, "vector")
        blocks = RowBlocks(
            indexed_df, most_common.end, sums / most_common.n, block_values
        )
        scatter = _sum_arrays(extract_tiles(blocks.partial_scatters()), "values")
        return Moments(
            most_common.n, sums, scatter.reshape(len(sums), -1) / most_common.n
        )


class RowBlocks:
    """Centred ``(row, vector)`` rows in equal-height blocks. Missing rows are zero-filled."""

    def __init__(
        self, vectors_df: DataFrame, n_rows: int, mean: np.ndarray, block_values: int
    ):
        self.spark = vectors_df.sparkSession
        self.width = len(mean)
        n_cores = core_count(vectors_df)
        self.height = height = max(
            1, min(block_values // self.width, math.ceil(n_rows / n_cores))
        )
        self.n_blocks = math.ceil(n_rows / height)
        n_tiles = max(self.n_blocks / _BLOCKS_PER_TILE, min(self.n_blocks, n_cores))
        self.lanes = math.ceil(math.sqrt(n_tiles))

        def build_block(table: pa.Table) -> pa.Table:
            block = np.zeros((height, len(mean)))
            row_offsets = table["row"].to_numpy() % height
            block[row_offsets] = flat(table["vector"]).reshape(len(table), -1) - mean
            return _build_block_row(table, block)

        ship_package(self.spark)
        # MLlib also derives the number of tiles from its input's partition count.
        self.blocks = (
            vectors_df.withColumn("block", F.expr(f"int(row div {height})"))
            .repartitionById(self.lanes**2, "block")
            .groupBy("block")
            .applyInArrow(build_block, _BLOCK_SCHEMA)
        )

    def partial_scatters(self) -> BlockMatrix:
        """Compute X^T X as a grid of tiles that sum to the scatter matrix.

        The two operands assign lanes using different digits of the block index, so each block is
        multiplied only by itself and each tile covers an equal share of the blocks.
        """
        left = self._in_lanes(self.blocks, self.n_blocks, self.height, self.width)
        right = self._in_lanes(
            self.blocks, self.n_blocks, self.height, self.width, digit=1
        )
        return left.transpose().multiply(right)

    def times(self, matrix: np.ndarray) -> DataFrame:
        """Multiply rows by a local ``matrix`` replicated per lane, returning ``(row, product)``."""
        height, n_columns = self.height, matrix.shape[1]

        def unpack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tiles in batches:
                row_indices = tiles["block"].to_numpy()[:, None] * height + np.arange(
                    height
                )
                values = (
                    flat(tiles["values"])
                    .reshape(len(tiles), n_columns, height)
                    .swapaxes(1, 2)
                )
                products = to_list_array(
                    np.arange(row_indices.size + 1) * n_columns, values.ravel()
                )
                yield pa.record_batch({"row": row_indices.ravel(), "product": products})

        lanes_df = self.spark.range(self.lanes, numPartitions=1).selectExpr(
            "int(id) AS block"
        )
        replicas_df = lanes_df.groupBy("block").applyInArrow(
            lambda lane: _build_block_row(lane, matrix), _BLOCK_SCHEMA
        )
        left = self._in_lanes(self.blocks, self.n_blocks, height, self.width)
        product = left.multiply(self._in_lanes(replicas_df, self.lanes, *matrix.shape))
        return extract_tiles(product).mapInArrow(
            unpack_tiles, "row long, product array<double>"
        )

    def _in_lanes(
        self,
        blocks_df: DataFrame,
        n_blocks: int,
        height: int,
        width: int,
        digit: int = 0,
    ) -> BlockMatrix:
        """Build a matrix where each block's lane is a base-``lanes`` ``digit`` of its index."""
        coordinates = F.expr(
            f"struct(bigint(block), (block div {self.lanes**digit}) % {self.lanes})"
        )
        shape = height, width, n_blocks * height, self.lanes * width
        # The BlockMatrix constructor makes the same call, but first pickles every value of an RDD.
        java_matrix = callMLlibFunc(
            "createBlockMatrix", blocks_df.select(coordinates, "matrix"), *shape
        )
        return BlockMatrix(java_matrix, *shape)


def extract_tiles(product: BlockMatrix) -> DataFrame:
    """Return ``(block, values)``: each tile's block row index and its column-major values."""
    tiles_df = callMLlibFunc(
        "getMatrixBlocks", product._java_matrix_wrapper._java_model
    )
    block = F.col("_1._1").cast("long")
    values = F.unwrap_udt("_2")["values"]
    return tiles_df.select(block, values).toDF("block", "values")


def _build_block_row(table: pa.Table, values: np.ndarray) -> pa.Table:
    """Build one row with the ``block`` of ``table`` and ``values`` as an MLlib dense ``matrix``."""
    height, width = values.shape
    dense_fields = {
        "type": 1,
        "numRows": height,
        "numCols": width,
        "isTransposed": True,
    }
    matrix = pa.array(
        [dense_fields | {"values": values.ravel()}], to_arrow_type(MatrixUDT())
    )
    return pa.table({"block": table["block"][:1], "matrix": matrix})


def _sum_arrays(df: DataFrame, array_col: str) -> np.ndarray:
    """Return the element-wise sum of equal-length arrays."""
    exploded_df = df.select(F.posexplode(F.col(array_col).cast("array<double>")))
    totals_df = exploded_df.groupBy("pos").agg(F.sum("col").alias("total"))
    return totals_df.toArrow().sort_by("pos")["total"].to_numpy()


def _select_finite_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast(_resolve_vector_type(df, vector_col))
    return df.filter(is_finite_vector(vector)).select(vector.alias("vector"))


def _resolve_vector_type(df: DataFrame, vector_col: str) -> str:
    ((_, dtype),) = df.select(vector_col).dtypes
    return dtype if dtype in _NARROW_TYPES else "array<double>"
