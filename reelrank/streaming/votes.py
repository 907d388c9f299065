"""Streaming vote aggregations. Votes are processed by event time, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ranking import top_k
from reelrank.operators.ratings import is_valid_vote, get_latest_ratings
from reelrank.sources.commits import KeyedTable
from reelrank.sources.storage import resolve_output_dir
from reelrank.sources.tables import stream_table
from reelrank.streaming.runner import process_available_batches

WEEKLY_CHART_LENGTH = 20

_VOTER_KEYS = ["user_id", "movie_id"]
_STANDING_SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp_ntz, replaced double"
_TOTAL_SCHEMA = (
    "movie_id long, vote_count long, vote_sum double, last_rated_at timestamp_ntz"
)
_WEEKLY_SCHEMA = "week_start date, rank int, movie_id long, n_users long"


def stream_vote_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each movie's vote count and average from each user's latest vote.

    Stores the latest votes (``standing``) and ``totals`` under ``vote_totals``. Each batch reads
    only the buckets for its keys and applies deltas to the totals, so a popular movie's earlier
    votes are never re-aggregated.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/vote_totals"
    latest_votes_table = KeyedTable(
        spark, f"{job_dir}/standing", _STANDING_SCHEMA, _VOTER_KEYS
    )
    totals_table = KeyedTable(spark, f"{job_dir}/totals", _TOTAL_SCHEMA, ["movie_id"])

    def upsert_votes_and_totals(votes_df: DataFrame, version: int) -> None:
        existing_votes_df = latest_votes_table.read(
            version, matching=votes_df.select(*_VOTER_KEYS)
        )
        changes_df = latest_votes_table.commit(
            version,
            _filter_newer_votes(get_latest_ratings(votes_df), existing_votes_df),
        )
        existing_totals_df = totals_table.read(
            version, matching=changes_df.select("movie_id")
        )
        totals_table.commit(
            version, _update_vote_totals(existing_totals_df, changes_df)
        )

    process_available_batches(
        _stream_valid_votes(spark, data_dir, files_per_batch),
        job_dir,
        upsert_votes_and_totals,
    )
    vote_average = (F.col("vote_sum") / F.col("vote_count")).alias("vote_average")
    return totals_table.read().select(
        "movie_id", "vote_count", vote_average, "last_rated_at"
    )


def stream_weekly_trending(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a weekly chart of the movies with the most distinct voters.

    A stateful aggregation counts voters and emits the counts that changed. Counts never decrease,
    so a week's new chart is the top k of its previous chart and the updated counts. Stores
    ``charts`` under ``weekly_trending``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/weekly_trending"
    charts_table = KeyedTable(
        spark, f"{job_dir}/charts", _WEEKLY_SCHEMA, ["week_start", "rank"], n_hashed=1
    )

    def update_charts(updated_counts_df: DataFrame, version: int) -> None:
        existing_df = charts_table.read(
            version, matching=updated_counts_df.select("week_start")
        ).drop("rank")
        unchanged_df = existing_df.join(
            updated_counts_df, ["week_start", "movie_id"], "left_anti"
        )
        order_by = [F.desc("n_users"), "movie_id"]
        new_charts_df = top_k(
            updated_counts_df.unionByName(unchanged_df),
            WEEKLY_CHART_LENGTH,
            order_by,
            ["week_start"],
        )
        charts_table.commit(version, new_charts_df)

    week_start = F.trunc(F.to_date("rated_at"), "week").alias("week_start")
    voter_count_stream = (
        _stream_valid_votes(spark, data_dir, files_per_batch)
        .select(week_start, "movie_id", "user_id")
        .dropDuplicates()
        .groupBy("week_start", "movie_id")
        .agg(F.count("*").alias("n_users"))
    )
    process_available_batches(
        voter_count_stream, job_dir, update_charts, output_mode="update"
    )
    return charts_table.read()


def _stream_valid_votes(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(spark, data_dir, "ratings", files_per_batch).filter(
        is_valid_vote()
    )


def _filter_newer_votes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep votes that are new or supersede an existing vote, adding its rating as ``replaced``."""
    vote = F.struct("rated_at", "rating")
    existing_vote = F.col("old")
    joined_df = incoming_df.join(
        existing_df.select(*_VOTER_KEYS, vote.alias("old")), _VOTER_KEYS, "left"
    )
    return joined_df.filter(existing_vote.isNull() | (vote > existing_vote)).withColumn(
        "replaced", existing_vote.rating
    )


def _update_vote_totals(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    deltas_df = changes_df.select(
        "movie_id",
        F.col("replaced").isNull().cast("long").alias("vote_count"),
        (F.col("rating") - F.coalesce("replaced", F.lit(0.0))).alias("vote_sum"),
        F.col("rated_at").alias("last_rated_at"),
    )
    return (
        totals_df.unionByName(deltas_df)
        .groupBy("movie_id")
        .agg(
            F.sum("vote_count").alias("vote_count"),
            F.sum("vote_sum").alias("vote_sum"),
            F.max("last_rated_at").alias("last_rated_at"),
        )
    )
