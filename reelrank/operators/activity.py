"""What users do over time: their sittings at the prompts, and their votes after a request."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.partitioning import lookup_join

SESSION_GAP = timedelta(minutes=30)
FOLLOW_UP_PERIOD = timedelta(hours=24)


def to_interval(length: timedelta) -> Column:
    """``length`` as a value that can be added to a timestamp."""
    return F.expr(f"INTERVAL {_to_micros(length)} MICROSECONDS")


def merge_sessions(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Join each user's spans that are at most ``gap`` apart, adding up their request counts.

    A span has ``user_id``, ``started_at``, ``ended_at``, ``n_genre_requests`` and
    ``n_title_requests``; it may be one request or a session found earlier. Spans that start in the
    same slot of length ``gap`` always join, so they are combined first. The window then sees at
    most one row per slot, however active a user is.
    """
    combined = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_genre_requests").alias("n_genre_requests"),
        F.sum("n_title_requests").alias("n_title_requests"),
    )
    slot, _ = _slot_and_offset(F.col("started_at"), gap)
    in_time = Window.partitionBy("user_id").orderBy("slot")
    last_end = F.max("ended_at").over(
        in_time.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("user_id", slot.alias("slot"))
        .agg(*combined)
        .withColumn("after_gap", F.col("started_at") > last_end + to_interval(gap))
        .withColumn("session", F.count_if("after_gap").over(in_time))
        .groupBy("user_id", "session")
        .agg(*combined)
        .drop("session")
    )


def count_follow_ups(
    requests: DataFrame,
    votes: DataFrame,
    charted: DataFrame,
    period: timedelta = FOLLOW_UP_PERIOD,
) -> DataFrame:
    """``(request_id, user_id, n_rated, n_followed)``: the movies rated in the ``period`` after.

    ``charted`` gives a ``movie_id`` the distinct ``genres`` in whose chart its film is, and
    ``n_followed`` counts the rated movies charted for the request's genre.

    Requests are not joined to votes, which would be quadratic in a busy user. Each movie becomes a
    few steps up and down in a running count, which every request reads at its own time.
    """
    slot, offset = _slot_and_offset(F.col("requested_at"), period)
    # The count over all movies is kept beside the genres' counts, as a scope of its own.
    asked = requests.select(
        "request_id",
        "user_id",
        slot.alias("slot"),
        offset.alias("offset"),
        F.posexplode(_genre_scopes(F.array("genre"))).alias("is_genre", "scope"),
    )
    steps = lookup_join(
        _build_count_deltas(votes, period), charted, "movie_id", "left"
    ).withColumn("scope", F.explode(_genre_scopes(F.coalesce("genres", F.array()))))
    moment = ["user_id", "slot", "scope", "offset"]
    running = F.sum("step").over(Window.partitionBy(*moment[:3]).orderBy("offset"))
    counts = (
        steps.select(*moment, "step", F.lit(False).alias("is_asked"))
        .union(asked.select(*moment, F.lit(0), F.lit(True)))
        .groupBy(*moment)
        .agg(F.sum("step").alias("step"), F.max("is_asked").alias("is_asked"))
        .withColumn("n", running)
        .filter("is_asked")
    )
    n, is_genre = F.col("n"), F.col("is_genre")
    return (
        lookup_join(asked, counts, moment)
        .groupBy("request_id", "user_id")
        .agg(
            F.sum(n * (1 - is_genre)).alias("n_rated"),
            F.sum(n * is_genre).alias("n_followed"),
        )
    )


def follow_up_slot(time: Column) -> Column:
    """The number of the period that holds ``time``; a request counts votes in it and the next."""
    return _slot_and_offset(time, FOLLOW_UP_PERIOD)[0]


def _build_count_deltas(votes: DataFrame, period: timedelta) -> DataFrame:
    """The offsets within a slot at which a request starts (+1) or stops (-1) counting a movie.

    Slots are one ``period`` long. A request counts the movie if it comes no later than the last
    vote in its own slot, or no earlier in its slot than the first vote is in the next one.
    """
    slot, offset = _slot_and_offset(F.col("rated_at"), period)
    until, since = F.col("until"), F.col("since")
    always = F.coalesce(since <= until, F.lit(False))

    def step(applies: Column, at: Column, change: int) -> Column:
        return F.when(
            applies, F.struct(at.alias("offset"), F.lit(change).alias("step"))
        )

    steps = F.array(
        step(until.isNotNull(), F.lit(0).cast("long"), 1),
        step(until.isNotNull() & ~always, until + 1, -1),
        step(since.isNotNull() & ~always, since, 1),
    )
    back = F.col("back")
    return (
        votes.withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy("user_id", "movie_id", (slot - back).alias("slot"))
        .agg(
            F.max(F.when(back == 0, offset)).alias("until"),
            F.min(F.when(back == 1, offset)).alias("since"),
        )
        .select("user_id", "movie_id", "slot", F.inline(steps))
        .dropna(subset="step")
    )


def _genre_scopes(genres: Column) -> Column:
    named = F.transform(
        F.array_compact(genres), lambda genre: F.concat(F.lit("genre:"), genre)
    )
    return F.array_prepend(named, "all")


def _slot_and_offset(time: Column, length: timedelta) -> tuple[Column, Column]:
    """Which stretch of ``length`` a time falls in, and how many microseconds into it."""
    day = F.to_date(time)
    seconds = (time - day.cast("timestamp_ntz")).cast("decimal(11, 6)")
    midnight = F.unix_date(day) * F.lit(_to_micros(timedelta(days=1)))
    micros = midnight + (seconds * 10**6).cast("long")
    offset = F.pmod(micros, F.lit(_to_micros(length)))
    return F.call_function("div", micros - offset, F.lit(_to_micros(length))), offset


def _to_micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)
