"""Jobs that rank the catalog by weighted rating, overall and by genre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import charts
from reelrank.operators.catalog import deduplicate_films, filter_genre
from reelrank.operators.charts import (
    CHART_COLUMNS,
    CHART_LENGTH,
    FEATURED_GENRES,
    GENRE_CHART_LENGTH,
    GENRE_VOTE_PERCENTILE,
    VOTE_PERCENTILE,
)
from reelrank.operators.profiling import count_where
from reelrank.operators.ratings import (
    REGULAR_VOTER_RATINGS,
    filter_regular_voters,
    vote_totals,
)
from reelrank.operators.updates import apply_changes, latest_changes
from reelrank.plans.inputs import Inputs
from reelrank.sources.storage import (
    materialize,
    resolve_output_dir,
    write_partitioned,
    write_sorted,
    write_table,
)
from reelrank.sources.tables import read_table

RANKING_COLUMNS = ("row_order", "title", "year", "genres", "weighted_rating")
GENRE_ANSWER_COLUMNS = ("request_id", "rank", "row_order", "title", "year")


def top_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    percentile: float = VOTE_PERCENTILE,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the top ``k`` films with a vote count at or above the catalog's ``percentile``."""
    return charts.chart(_load_scored_catalog(spark, data_dir, percentile), k).select(
        "rank", *CHART_COLUMNS
    )


def full_ranking(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank every qualifying film. Writes ``full_ranking`` in rank order."""
    ranking = ranking_rows(_load_scored_catalog(spark, data_dir)).orderBy("rank")
    return write_table(ranking, f"{resolve_output_dir(spark, output_dir)}/full_ranking")


def ranking_rows(scored: DataFrame) -> DataFrame:
    """Build the rows that :func:`full_ranking` writes."""
    return charts.rank_by_score(scored.select(*RANKING_COLUMNS)).select(
        "rank", *RANKING_COLUMNS
    )


def chart_priors(
    spark: SparkSession, data_dir: str, *, vote_level: int = 433
) -> DataFrame:
    """Return the charts' vote threshold and mean rating, with counts of qualifying films."""
    inputs = Inputs(spark, data_dir)
    m = F.lit(inputs.priors.m).cast("long")
    c = F.lit(inputs.priors.c).cast("double")
    has_enough_votes = F.col("vote_count") >= m
    conditions = {
        "n_enough_votes": has_enough_votes,
        "n_qualified": has_enough_votes & F.col("vote_average").isNotNull(),
        f"n_over_{vote_level}": F.col("vote_count") > vote_level,
    }
    counts = count_where(inputs.catalog, {"n_rows": F.lit(True), **conditions})
    return counts.select("n_rows", m.alias("m"), c.alias("c"), *conditions)


def chart_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (50, 60, 75, 85, 90, 95, 99),
) -> DataFrame:
    """Compare the top chart at each vote percentile against the baseline chart."""
    catalog = Inputs(spark, data_dir).catalog
    return charts.sweep_thresholds(
        catalog, percentiles, baseline=round(100 * VOTE_PERCENTILE)
    )


def top_by_genre(
    spark: SparkSession, data_dir: str, *, k: int = GENRE_CHART_LENGTH
) -> DataFrame:
    """Return the top ``k`` films per genre, using catalog-wide priors."""
    return charts.build_genre_charts(_load_scored_catalog(spark, data_dir), k)


def genre_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    genre: str = "Crime",
    k: int = GENRE_CHART_LENGTH,
) -> DataFrame:
    """Return the top ``k`` films in ``genre``, using catalog-wide priors."""
    top_films = charts.chart(
        filter_genre(_load_scored_catalog(spark, data_dir), genre), k
    )
    return top_films.select("rank", "row_order", "title", "year", "weighted_rating")


def decade_genre_charts(
    spark: SparkSession, data_dir: str, *, k: int = GENRE_CHART_LENGTH
) -> DataFrame:
    """Return the top ``k`` films per genre and decade."""
    return charts.build_decade_charts(_load_scored_catalog(spark, data_dir), k)


def answer_genre_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join each genre request to that genre's chart. Writes ``genre_answers``."""
    requests = Inputs(spark, data_dir).requests("genre_requests")
    answers = charts.join_genre_charts(
        requests, materialize(top_by_genre(spark, data_dir))
    )
    path = f"{resolve_output_dir(spark, output_dir)}/genre_answers"
    return write_sorted(
        answers.select(*GENRE_ANSWER_COLUMNS), path, "request_id", "rank"
    )


def chart_export(
    spark: SparkSession,
    data_dir: str,
    *,
    featured: Sequence[str] = FEATURED_GENRES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the data for every bar chart to ``charts``, partitioned by chart.

    There is an overall chart, a long one for every genre and a short one for ``featured`` genres.
    """
    chart_rows = charts.build_bar_charts(
        _load_scored_catalog(spark, data_dir), featured
    )
    return write_partitioned(
        chart_rows, f"{resolve_output_dir(spark, output_dir)}/charts", "chart"
    )


def genre_priors(
    spark: SparkSession, data_dir: str, *, percentile: float = GENRE_VOTE_PERCENTILE
) -> DataFrame:
    """Return the vote threshold and mean rating for each genre."""
    return charts.fit_priors_by_genre(Inputs(spark, data_dir).catalog, percentile)


def genre_local_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    genre: str | None = None,
    percentile: float = GENRE_VOTE_PERCENTILE,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Return the top ``k`` films of one or each genre, using genre priors and truncated ratings."""
    top_films = charts.build_local_genre_charts(
        Inputs(spark, data_dir).catalog, percentile, k, genre
    )
    return top_films.select(
        "genre",
        "rank",
        "row_order",
        "title",
        "year",
        "vote_count",
        "vote_average",
        "popularity",
        F.col("weighted_rating").alias("wr"),
    )


def chart_movers(
    spark: SparkSession, data_dir: str, *, k: int = CHART_LENGTH
) -> DataFrame:
    """Report which films enter, leave or move within the top chart after applying the updates."""
    inputs = Inputs(spark, data_dir)
    before = deduplicate_films(inputs.catalog)
    after = apply_changes(before, latest_changes(inputs.table("metadata_updates")))
    old_chart, new_chart = (
        charts.build_film_chart(
            materialize(films.select("id", "vote_count", "vote_average")), k
        )
        for films in (before, after)
    )
    return charts.compare_charts(old_chart, new_chart)


def regular_voter_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    least_ratings: int = REGULAR_VOTER_RATINGS,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Build the top chart from regular voters' ratings, counting each voter once per movie."""
    inputs = Inputs(spark, data_dir)
    movie_totals = materialize(
        vote_totals(filter_regular_voters(inputs.ratings, least_ratings))
    )
    top_films = charts.build_film_chart(
        movie_totals.withColumnRenamed("movie_id", "id"), k
    )
    return (
        top_films.withColumnRenamed("id", "movie_id")
        .join(inputs.movie_films.select("movie_id", "title"), "movie_id", "left")
        .select(
            "rank", "movie_id", "title", "vote_count", "vote_average", "weighted_rating"
        )
    )


def _load_scored_catalog(
    spark: SparkSession, data_dir: str, percentile: float = VOTE_PERCENTILE
) -> DataFrame:
    return charts.score_catalog(
        read_table(spark, data_dir, "movies_metadata"), percentile
    )
