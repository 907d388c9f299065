"""Principal component analysis (PCA) of a vector column, using moments aggregated in Spark."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.storage import ship_package


@dataclass(frozen=True)
class Projection:
    """Orthonormal ``axes`` (columns) centered on ``mean``, with the standard deviation of each."""

    mean: np.ndarray
    axes: np.ndarray
    deviations: np.ndarray

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        """Project each row onto the axes. Pairwise distances never increase."""
        return (matrix - self.mean) @ self.axes


def fit_principal_axes(
    vectors: DataFrame,
    to_matrix: Callable[[pa.Array], np.ndarray],
    width: int,
    n_components: int,
) -> Projection:
    """Fit the top ``n_components`` principal axes of the single column in ``vectors``.

    ``to_matrix`` converts a batch of that column to a matrix with ``width`` columns. Each task
    emits at most ``(width + 1) ** 2`` partial sums of products, never the vectors themselves.
    """

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack([to_matrix(batch[0]), np.ones(batch.num_rows)])
            sums += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [nonzero_indices, sums.flat[nonzero_indices]], ["cell", "sum"]
        )

    ship_package(vectors.sparkSession)
    partial_sums = vectors.mapInArrow(sum_products, "cell long, sum double")
    totals = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["sum"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    variances, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    variances = variances[::-1][:n_components]
    axes = axes[:, ::-1][:, :n_components]
    # Eigenvector signs are arbitrary, so normalize them to keep results consistent across runs.
    signs = np.sign(np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], axis=0))
    return Projection(mean, axes * signs, np.sqrt(np.maximum(variances, 0)))
