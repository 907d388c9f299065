"""Streaming jobs for genre and title requests.

Late requests are always accepted, so there are no watermarks: the state store retains every
request id for deduplication, and all other state is persisted in tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.activity import (
    SESSION_GAP,
    count_follow_ups,
    follow_up_slot,
    to_interval,
    merge_sessions,
)
from reelrank.operators.charts import join_genre_charts
from reelrank.operators.partitioning import lookup_join
from reelrank.operators.ratings import is_valid_vote
from reelrank.plans.charts import top_by_genre
from reelrank.plans.inputs import Inputs
from reelrank.sources.commits import AppendTable, KeyedTable
from reelrank.sources.storage import materialize, resolve_output_dir, write_if_absent
from reelrank.sources.tables import stream_table
from reelrank.streaming.runner import process_available_batches

_GENRE_ANSWER_SCHEMA = "request_id long, rank int, requested_at timestamp_ntz, row_order long, title string, year int"
_TITLE_ANSWER_SCHEMA = (
    "request_id long, rank int, requested_at timestamp_ntz, status string, seed long, "
    "row_order long, title string, weighted_rating double"
)
_SESSION_KEYS = ["user_id", "started_at", "ended_at"]
_SESSION_SCHEMA = (
    "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "n_genre_requests long, n_title_requests long"
)
_EVENT_SCHEMA = (
    "user_id long, slot long, request_id long, genre string, requested_at timestamp_ntz, "
    "movie_id long, rated_at timestamp_ntz"
)
_FOLLOW_UP_SCHEMA = "request_id long, user_id long, n_rated long, n_followed long"


def stream_genre_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Answer each incoming genre request exactly once.

    Writes the genre ``charts`` once and appends to ``answers``, both under ``genre_service``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/genre_service"
    charts_df = write_if_absent(
        spark, f"{job_dir}/charts", lambda: top_by_genre(spark, data_dir)
    )
    answers_table = AppendTable(spark, f"{job_dir}/answers", _GENRE_ANSWER_SCHEMA)

    def answer_requests(requests_df: DataFrame, version: int) -> None:
        answers_table.commit(version, join_genre_charts(requests_df, charts_df))

    process_available_batches(
        _stream_deduplicated_requests(
            spark, data_dir, "genre_requests", files_per_batch
        ),
        job_dir,
        answer_requests,
    )
    return answers_table.read()


def stream_title_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Answer each incoming title request exactly once. An invalid pattern fails only its request.

    Writes the ``text_index`` once, with its vectors, title index and priors, and appends to
    ``answers``, both under ``title_service``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/title_service"
    service = Inputs(spark, data_dir).stored_title_service(f"{job_dir}/text_index")
    answers_table = AppendTable(spark, f"{job_dir}/answers", _TITLE_ANSWER_SCHEMA)

    def answer_requests(requests_df: DataFrame, version: int) -> None:
        answers_table.commit(version, service.answer(requests_df))

    process_available_batches(
        _stream_deduplicated_requests(
            spark, data_dir, "title_requests", files_per_batch
        ),
        job_dir,
        answer_requests,
    )
    return answers_table.read()


def stream_request_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each user's genre and title requests into the ``sessions`` table.

    Each batch is merged only with the stored sessions it could affect. A late request may
    extend a session or merge two sessions.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/request_sessions"
    sessions_table = KeyedTable(
        spark, f"{job_dir}/sessions", _SESSION_SCHEMA, _SESSION_KEYS, n_hashed=1
    )

    def stream_request_intervals(table: str) -> DataFrame:
        return (
            _stream_deduplicated_requests(
                spark, data_dir, table, files_per_batch, named_users=True
            )
            .withColumns(
                {"started_at": F.col("requested_at"), "ended_at": F.col("requested_at")}
            )
            .select(
                *_SESSION_KEYS,
                F.lit(int(table == "genre_requests")).alias("n_genre_requests"),
                F.lit(int(table == "title_requests")).alias("n_title_requests"),
            )
        )

    def update_sessions(batch_df: DataFrame, version: int) -> None:
        min_ended_at = batch_df.agg(
            F.min("started_at") - to_interval(SESSION_GAP)
        ).scalar()
        existing_df = sessions_table.read(
            version, F.col("ended_at") >= min_ended_at, batch_df.select("user_id")
        )
        sessions_table.replace(
            version, existing_df, merge_sessions(existing_df.unionByName(batch_df))
        )

    process_available_batches(
        stream_request_intervals("genre_requests").union(
            stream_request_intervals("title_requests")
        ),
        job_dir,
        update_sessions,
    )
    return sessions_table.read()


def stream_request_follow_up(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count the movies a user rated within a day of each genre request, and those it recommended.

    Stores the ``events`` of both streams and the ``counts`` under ``request_follow_up``. Each batch
    recomputes counts only for its own requests and the earlier requests its votes could affect.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/request_follow_up"
    chart_movies_df = write_if_absent(
        spark,
        f"{job_dir}/charted_movies",
        lambda: _get_chart_movie_genres(spark, data_dir),
    )
    events_table = AppendTable(spark, f"{job_dir}/events", _EVENT_SCHEMA)
    counts_table = KeyedTable(
        spark, f"{job_dir}/counts", _FOLLOW_UP_SCHEMA, ["request_id"]
    )
    is_vote = F.col("request_id").isNull()

    def update_counts(batch_df: DataFrame, version: int) -> None:
        # Files are roughly time-ordered, so this filter prunes nearly all of the old files.
        recent_events_df = events_table.read().filter(
            F.col("slot") >= batch_df.agg(F.min("slot") - 1).first()[0]
        )
        requests_df = recent_events_df.filter(~is_vote)
        new_events_df = _filter_near_anchors(batch_df, requests_df, [0, 1])
        affected_requests_df = materialize(
            _filter_near_anchors(requests_df, new_events_df, [-1, 0])
        )
        candidate_votes_df = _filter_near_anchors(
            recent_events_df.filter(is_vote), affected_requests_df, [0, 1]
        )
        counts_table.commit(
            version,
            count_follow_ups(affected_requests_df, candidate_votes_df, chart_movies_df),
        )

    request_stream = _stream_deduplicated_requests(
        spark, data_dir, "genre_requests", files_per_batch, named_users=True
    )
    vote_stream = stream_table(spark, data_dir, "ratings", files_per_batch).filter(
        is_valid_vote()
    )
    event_stream = request_stream.unionByName(vote_stream, allowMissingColumns=True)
    slot = follow_up_slot(F.coalesce("requested_at", "rated_at"))
    process_available_batches(
        event_stream.withColumn("slot", slot), job_dir, update_counts, log=events_table
    )
    return counts_table.read()


def _stream_deduplicated_requests(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None,
    named_users: bool = False,
) -> DataFrame:
    request_stream = stream_table(spark, data_dir, table, files_per_batch)
    if named_users:
        request_stream = request_stream.filter(F.col("user_id").isNotNull())
    return request_stream.dropDuplicates(["request_id"])


def _get_chart_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``movie_id`` whose film appears in a genre chart, with the chart ``genres``."""
    grouped_by_film = top_by_genre(spark, data_dir).groupBy("row_order")
    chart_genres_df = grouped_by_film.agg(F.collect_list("genre").alias("genres"))
    movies_df = Inputs(spark, data_dir).movie_films.select("movie_id", "row_order")
    return lookup_join(movies_df, chart_genres_df, "row_order").drop("row_order")


def _filter_near_anchors(
    events_df: DataFrame, anchors_df: DataFrame, slot_offsets: list[int]
) -> DataFrame:
    """Keep events whose slot is at one of ``slot_offsets`` from an anchor of the same user."""
    shifted_slot = F.explode(
        F.array(*(F.col("slot") + offset for offset in slot_offsets))
    ).alias("slot")
    join_keys_df = anchors_df.select("user_id", shifted_slot).distinct()
    return lookup_join(events_df, join_keys_df, ["user_id", "slot"], "left_semi")
