"""Exact, linearly interpolated quantiles for columns of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.partitioning import lookup_join

SKETCH_ACCURACY = 20_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: dict[str, float],
    group_cols: Sequence[str] = (),
    also: Sequence[Column] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the quantiles named in ``probabilities``, per group or globally, ignoring nulls.

    Plain ``percentile`` holds all of a group's distinct values in one task. To avoid that, a sketch
    first finds lower and upper bounds for each quantile, and values are clamped to them. This
    preserves the quantile while only a few in every ``accuracy`` values remain distinct.

    The extra aggregates in ``also`` are computed in the same pass.
    """
    value = F.col(column).cast("double")
    margin = 3 / accuracy
    bound_probs = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities.values()
        for offset in (-margin, margin)
    ]
    # Smaller groups need no bounds, and their margin would be less than one row.
    bounds = F.when(
        F.count(value) > accuracy, F.percentile_approx(value, bound_probs, accuracy)
    )
    bounds_df = df.groupBy(*group_cols).agg(bounds.alias("_ends"))
    if group_cols:
        with_bounds = lookup_join(df, bounds_df, list(group_cols), "left")
    else:
        with_bounds = df.withColumn("_ends", bounds_df.scalar())

    def build_quantile(index: int, probability: float) -> Column:
        low = F.col("_ends")[2 * index]
        high = F.col("_ends")[2 * index + 1]
        clamped = F.when(value < low, low).when(value > high, high).otherwise(value)
        return F.percentile(clamped, probability)

    quantiles = (
        build_quantile(i, p).alias(name)
        for i, (name, p) in enumerate(probabilities.items())
    )
    return with_bounds.groupBy(*group_cols).agg(*quantiles, *also)
