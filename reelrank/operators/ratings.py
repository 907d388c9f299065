"""Validation, deduplication and aggregation of the user vote log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalog import explode_distinct_genres
from reelrank.operators.partitioning import lookup_join
from reelrank.sources.storage import materialize

# Bounds of the rating scale, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKED_RATING = 4.0

# Minimum ratings per user to count as a regular voter, and to have one held out for testing.
REGULAR_VOTER_RATINGS = 20
HOLDOUT_RATINGS = 5

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def is_valid_vote() -> Column:
    """Return whether a row's rating is within the valid range; false for null and NaN."""
    return F.col("rating").isNotNull() & F.col("rating").between(MIN_RATING, MAX_RATING)


def clip_rating(rating: Column) -> Column:
    """Clip a predicted rating to the valid range."""
    return F.least(F.greatest(rating, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def get_latest_ratings(votes: DataFrame, count_votes: bool = False) -> DataFrame:
    """Return the latest valid vote per user and movie, breaking ties by highest rating.

    ``count_votes`` adds ``n_votes``, the number of distinct valid votes for that user and movie.
    """
    valid_df = votes.filter(is_valid_vote()).select(
        "user_id", "movie_id", "rating", "rated_at"
    )
    counts = [F.count("*").alias("n_votes")] if count_votes else []
    latest = (
        (valid_df.distinct() if count_votes else valid_df)
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rated_at", "rating")).alias("vote"), *counts)
    )
    return latest.select(
        "user_id", "movie_id", "vote.rating", "vote.rated_at", *latest.columns[3:]
    )


def filter_liked(ratings: DataFrame) -> DataFrame:
    """Keep the ratings at or above :data:`LIKED_RATING`."""
    return ratings.filter(F.col("rating") >= LIKED_RATING)


def filter_regular_voters(
    ratings: DataFrame, min_ratings: int = REGULAR_VOTER_RATINGS
) -> DataFrame:
    """Keep the ratings of users with at least ``min_ratings`` ratings."""
    regular_voters = (
        ratings.groupBy("user_id").count().filter(F.col("count") >= min_ratings)
    )
    return lookup_join(
        ratings, regular_voters.select("user_id"), "user_id", "left_semi"
    )


def vote_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``vote_count`` and ``vote_average`` per movie."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("vote_count"), F.avg("rating").alias("vote_average")
    )


def hold_out_last(
    ratings: DataFrame, min_ratings: int = HOLDOUT_RATINGS
) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated ratings into training and holdout sets.

    The holdout set has the latest rating of each user with at least ``min_ratings`` ratings.
    """
    latest = F.max(F.struct("rated_at", "movie_id", "rating")).alias("last")
    held_out = materialize(
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("n"), latest)
        .filter(F.col("n") >= min_ratings)
        .select("user_id", "last.movie_id", "last.rating", "last.rated_at")
    )
    return (
        materialize(ratings.join(held_out, ["user_id", "movie_id"], "left_anti")),
        held_out,
    )


def estimate_genre_audience(votes: DataFrame, films: DataFrame) -> DataFrame:
    """Count votes and approximate distinct voters per genre, monthly and for the period ``all``.

    ``films`` maps each ``movie_id`` to its ``genres``. Only HyperLogLog sketches of the voters are
    shuffled, and the monthly sketches are merged for the total.
    """
    month = F.trunc(F.to_date("rated_at"), "month").alias("month")
    monthly = (
        explode_distinct_genres(votes.filter(is_valid_vote()).join(films, "movie_id"))
        .groupBy("genre", month)
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("voters"),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("genre", "period")
        .agg(
            F.sum("n").alias("n_votes"),
            F.hll_sketch_estimate(F.hll_union_agg("voters")).alias("n_users"),
        )
    )
