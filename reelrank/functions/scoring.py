"""Column expressions for computing and comparing scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point error varies between distributed sums, so scores are compared at this precision.
SCORE_DECIMAL_PLACES = 9


def weighted_rating(votes: Column, rating: Column, m: Column, c: Column) -> Column:
    """Compute the Bayesian average of ``rating``, with prior mean ``c`` weighted as ``m`` votes."""
    return F.try_divide(votes * rating + m * c, votes.cast("double") + m)


def comparable(score: Column | str) -> Column:
    """Round ``score`` so that floating-point noise does not affect comparisons."""
    value = F.col(score) if isinstance(score, str) else score
    scale = 10.0**SCORE_DECIMAL_PLACES
    # ``F.round()`` converts every value via a decimal string, which is slower than the sort itself.
    return F.when(
        F.abs(value) < 2**52 / scale, F.rint(value * scale) / scale
    ).otherwise(value)


def build_ranking_order(score: str, *tie_breakers: str) -> list[Column]:
    """Build the shared ranking order: score descending (nulls last), tie-breakers ascending."""
    return [
        comparable(score).desc_nulls_last(),
        *(F.asc(name) for name in tie_breakers),
    ]
