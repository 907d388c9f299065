"""Charts: films ranked by a weighted rating that is shrunk toward the catalog mean."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import truncate_int
from reelrank.functions.scoring import build_ranking_order, comparable, weighted_rating
from reelrank.operators.catalog import (
    explode_distinct_genres,
    filter_min_votes,
    filter_not_null,
    explode_genre_entries,
    cast_catalog,
)
from reelrank.operators.partitioning import lookup_join, spread
from reelrank.operators.quantiles import exact_quantiles
from reelrank.operators.ranking import number_rows, top_k
from reelrank.sources.storage import materialize

# Vote count percentiles required to qualify for the overall chart and for a genre's local chart.
VOTE_PERCENTILE = 0.95
GENRE_VOTE_PERCENTILE = 0.85

# Row limits for the overall chart and for each genre's subset of the overall ranking.
CHART_LENGTH = 250
GENRE_CHART_LENGTH = 20

CHART_COLUMNS = (
    "row_order",
    "title",
    "year",
    "genres",
    "popularity",
    "vote_average",
    "vote_count",
    "weighted_rating",
)

# The bar charts: one overall, a short one for each featured genre and a long one for every genre.
OVERALL_BARS = 15
FEATURED_BARS = 10
FEATURED_GENRES = ("Crime", "Action", "Romance")


@dataclass(frozen=True)
class Priors:
    """The minimum vote count ``m`` and the mean rating ``c``. Each is None if there is no data."""

    m: int | None
    c: float | None

    def weighted_rating(self) -> Column:
        """Build the weighted rating expression over ``vote_count`` and ``vote_average``."""
        return _score(F.lit(self.m).cast("long"), F.lit(self.c).cast("double"))


def fit_priors(typed_df: DataFrame, percentile: float = VOTE_PERCENTILE) -> Priors:
    """Compute both priors over the whole catalog, including rows with no votes."""
    row = _aggregate_priors(typed_df, {"m": percentile}).first()
    return Priors(row.m, row.c)


def score_films(typed_df: DataFrame, priors: Priors) -> DataFrame:
    """Keep rated rows that meet the vote threshold and add their ``weighted_rating``."""
    qualified = filter_not_null(
        filter_min_votes(typed_df, priors.m or 0), "vote_average"
    )
    return qualified.withColumn("weighted_rating", priors.weighted_rating())


def score_catalog(raw_df: DataFrame, percentile: float = VOTE_PERCENTILE) -> DataFrame:
    """Fit priors on a raw catalog and apply :func:`score_films`, pushing down the vote filter."""
    priors = fit_priors(cast_catalog(raw_df), percentile)
    return score_films(cast_catalog(filter_min_votes(raw_df, priors.m or 0)), priors)


def select_chart_columns(scored: DataFrame) -> DataFrame:
    """Select the columns displayed in a chart."""
    return scored.select(*CHART_COLUMNS)


def chart(
    scored: DataFrame,
    k: int = CHART_LENGTH,
    group_by: Sequence[str] = (),
    key: str = "row_order",
) -> DataFrame:
    """Return the top ``k`` rows, overall or per ``group_by``, breaking ties by lowest ``key``."""
    return top_k(scored, k, build_ranking_order("weighted_rating", key), group_by)


def build_film_chart(films: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Build a chart from a typed table with one row per ``id``, using priors fitted on it."""
    return chart(score_films(films, fit_priors(films)), k, key="id")


def rank_by_score(scored: DataFrame) -> DataFrame:
    """Add a ``rank`` by weighted rating to every scored row."""
    return number_rows(
        scored, build_ranking_order("weighted_rating", "row_order"), "rank"
    )


def build_genre_charts(scored: DataFrame, k: int = GENRE_CHART_LENGTH) -> DataFrame:
    """Return the top ``k`` scored rows per genre."""
    return chart(explode_distinct_genres(scored), k, ["genre"]).select(
        "genre", "rank", "row_order", "title", "year", "weighted_rating"
    )


def build_decade_charts(scored: DataFrame, k: int = GENRE_CHART_LENGTH) -> DataFrame:
    """Return the top ``k`` scored rows per genre and decade."""
    year = F.col("year")
    with_decade = filter_not_null(scored, "year").withColumn("decade", year - year % 10)
    return chart(explode_distinct_genres(with_decade), k, ["genre", "decade"]).select(
        "genre", "decade", "rank", "row_order", "title", "weighted_rating"
    )


def build_bar_charts(
    scored: DataFrame, featured: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return the data for all bar charts, with each row labelled by its ``chart`` name."""
    genre = F.col("genre")
    is_featured = genre.isin(*featured) & (F.col("rank") <= FEATURED_BARS)
    chart_names = F.array(
        F.concat(F.lit(f"top{GENRE_CHART_LENGTH}:"), genre),
        F.when(is_featured, F.concat(F.lit(f"top{FEATURED_BARS}:"), genre)),
    )
    columns = ("rank", "row_order", "title", "weighted_rating")
    overall = chart(scored, OVERALL_BARS).select(
        F.lit("overall").alias("chart"), *columns
    )
    by_genre = build_genre_charts(scored).select(
        F.explode(F.array_compact(chart_names)).alias("chart"), *columns
    )
    return overall.unionByName(by_genre)


def join_genre_charts(requests: DataFrame, charts: DataFrame) -> DataFrame:
    """Left-join requests to the stored genre charts. Unmatched requests get null chart columns."""
    return spread(requests, "request_id").join(charts, "genre", "left")


def fit_priors_by_genre(
    typed_df: DataFrame, percentile: float = GENRE_VOTE_PERCENTILE
) -> DataFrame:
    """Compute ``n_entries`` and the priors for each genre.

    ``m`` is the untruncated vote threshold and ``c`` is the mean of the truncated ratings.
    """
    entries = _truncated_rating_entries(typed_df).select(
        "genre", "vote_count", "vote_average"
    )
    return _aggregate_genre_priors(materialize(entries), percentile)


def build_local_genre_charts(
    typed_df: DataFrame,
    percentile: float = GENRE_VOTE_PERCENTILE,
    k: int = CHART_LENGTH,
    genre: str | None = None,
) -> DataFrame:
    """Build charts for one or all genres using per-genre priors, keeping duplicate genre entries."""
    entries = _truncated_rating_entries(typed_df.select(*CHART_COLUMNS[:-1]))
    entries = materialize(
        entries if genre is None else entries.filter(F.col("genre") == genre)
    )
    entries = lookup_join(
        entries, _aggregate_genre_priors(entries, percentile), "genre"
    )
    qualified = filter_not_null(entries, "vote_average").filter(
        F.col("vote_count") >= F.col("m")
    )
    scored = qualified.withColumn("weighted_rating", _score(F.col("m"), F.col("c")))
    return chart(scored, k, ["genre"])


def sweep_thresholds(
    typed_df: DataFrame,
    percentiles: Sequence[int],
    baseline: int,
    k: int = CHART_LENGTH,
) -> DataFrame:
    """Report the qualifying film count, top film and baseline overlap for each vote percentile.

    ``n_shared`` counts the films that are also in the chart of the ``baseline`` percentile.
    """
    all_percentiles = sorted({*percentiles, baseline})
    priors = _aggregate_priors(
        typed_df, {f"m{p}": p / 100 for p in all_percentiles}
    ).first()
    thresholds = F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(p).alias("percentile"),
                    F.lit(priors[f"m{p}"]).cast("long").alias("m"),
                )
                for p in all_percentiles
            )
        )
    )
    scored = (
        filter_not_null(typed_df, "vote_average")
        .select("row_order", "vote_count", "vote_average", thresholds)
        .filter(F.col("vote_count") >= F.col("m"))
        .withColumn(
            "weighted_rating", _score(F.col("m"), F.lit(priors.c).cast("double"))
        )
    )
    charts = chart(scored, k, ["percentile"])
    baseline_chart = charts.filter(F.col("percentile") == baseline).select(
        "row_order", F.col("rank").alias("usual_rank")
    )
    overlap = (
        charts.join(baseline_chart, "row_order", "left")
        .groupBy("percentile")
        .agg(
            F.min_by("row_order", "rank").alias("best_row_order"),
            F.count("usual_rank").cast("int").alias("n_shared"),
        )
    )
    qualified_counts = scored.groupBy("percentile").agg(
        F.count("*").alias("n_qualified")
    )
    return (
        typed_df.sparkSession.range(1)
        .select(thresholds)
        .filter(F.col("percentile").isin(*percentiles))
        .join(qualified_counts, "percentile", "left")
        .join(overlap, "percentile", "left")
        .fillna(0, ["n_qualified", "n_shared"])
    )


def compare_charts(old_chart: DataFrame, new_chart: DataFrame) -> DataFrame:
    """Return the old rank, new rank and ``movement`` label for every ``id`` in either chart."""
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return (
        old_chart.select("id", F.col("rank").alias("old_rank"))
        .join(new_chart.select("id", F.col("rank").alias("new_rank")), "id", "full")
        .withColumn("movement", movement)
    )


def _aggregate_priors(typed_df: DataFrame, percentiles: dict[str, float]) -> DataFrame:
    """Return one row with an integer vote threshold per percentile and the mean rating ``c``."""
    mean_rating = F.avg("vote_average").alias("c")
    priors = exact_quantiles(typed_df, "vote_count", percentiles, also=[mean_rating])
    return priors.select(
        *(truncate_int(comparable(name)).alias(name) for name in percentiles), "c"
    )


def _aggregate_genre_priors(entries: DataFrame, percentile: float) -> DataFrame:
    extra_aggs = [F.count("*").alias("n_entries"), F.avg("vote_average").alias("c")]
    priors = exact_quantiles(
        entries, "vote_count", {"m": percentile}, ["genre"], extra_aggs
    )
    return priors.select("genre", "n_entries", comparable("m").alias("m"), "c")


def _score(m: Column, c: Column) -> Column:
    return weighted_rating(F.col("vote_count"), F.col("vote_average"), m, c)


def _truncated_rating_entries(typed_df: DataFrame) -> DataFrame:
    entries = explode_genre_entries(typed_df).filter(F.col("genre_no") > 0)
    return entries.withColumn("vote_average", truncate_int(F.col("vote_average")))
