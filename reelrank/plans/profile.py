"""Profiling and data quality jobs for a loaded catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import safe_int, safe_number
from reelrank.functions.records import record_names
from reelrank.operators import profiling
from reelrank.operators.charts import select_chart_columns, score_films
from reelrank.operators.ratings import estimate_genre_audience
from reelrank.operators.tfidf import find_frequent_terms
from reelrank.plans.ingest import clean_rows
from reelrank.plans.inputs import Inputs
from reelrank.sources.storage import materialize
from reelrank.sources.tables import read_table

NUMERIC_COLUMNS = ("revenue", "runtime", "vote_average", "vote_count")
RECORD_LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)


def preview_catalog(
    spark: SparkSession, data_dir: str, *, n: int | None = 30
) -> DataFrame:
    """Return the first ``n`` catalog records in source order, or all of them if ``n`` is None."""
    return profiling.preview(read_table(spark, data_dir, "movies_metadata"), n).select(
        "position",
        "row_order",
        "id",
        "title",
        record_names(F.col("genres")).alias("genres"),
        "release_date",
        "vote_count",
    )


def vote_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote counts in source order to show where the most-voted films appear."""
    vote_counts = Inputs(spark, data_dir).catalog.select("row_order", "vote_count")
    return profiling.preview(vote_counts, None).select(
        "position", "row_order", "vote_count"
    )


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's row and column counts at each preprocessing stage."""
    inputs = Inputs(spark, data_dir)
    stages = {
        "raw_catalog": inputs.raw_catalog,
        "clean_catalog": clean_rows(inputs),
        "qualified": select_chart_columns(score_films(inputs.catalog, inputs.priors)),
        "corpus": inputs.corpus,
    }
    return profiling.table_shapes(stages, "stage")


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw catalog column's data type and non-null count, plus the total row count."""
    raw_catalog = read_table(spark, data_dir, "movies_metadata")
    return profiling.column_profile(raw_catalog.drop("row_order"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the numeric catalog columns."""
    return profiling.summarize(
        read_table(spark, data_dir, "movies_metadata"), NUMERIC_COLUMNS
    )


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in one pass with approximate quantiles and distinct counts."""
    parsed = {
        "budget": safe_int(F.col("budget")),
        "popularity": safe_number(F.col("popularity")),
    }
    catalog = read_table(spark, data_dir, "movies_metadata").withColumns(parsed)
    return profiling.summarize_approximately(catalog, [*parsed, *NUMERIC_COLUMNS])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric columns and ``year``."""
    return profiling.correlations(
        Inputs(spark, data_dir).catalog, [*NUMERIC_COLUMNS, "year"]
    )


def rating_by_vote_count(
    spark: SparkSession, data_dir: str, *, max_votes: int = 100
) -> DataFrame:
    """Return the film count and mean rating for each vote count up to ``max_votes``."""
    return profiling.vote_count_histogram(Inputs(spark, data_dir).catalog, max_votes)


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available genres and their film counts, in order of first appearance."""
    inputs = Inputs(spark, data_dir)
    return profiling.summarize_genres(inputs.catalog, inputs.priors)


def parse_record_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names from the catalog's record list columns and flag malformed lists."""
    raw_catalog = read_table(spark, data_dir, "movies_metadata")
    return profiling.decode_record_lists(raw_catalog, RECORD_LIST_COLUMNS)


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate film ids and whether their rows conflict."""
    return profiling.find_duplicate_ids(read_table(spark, data_dir, "movies_metadata"))


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each link has a film id and matches zero, one or multiple catalog rows."""
    inputs = Inputs(spark, data_dir)
    links_full = inputs.table("links_full")
    links_small = inputs.table("links_small")
    return profiling.audit_links(links_full, links_small, inputs.catalog)


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, *, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find stop word candidates: terms estimated to occur in at least ``share`` of descriptions."""
    inputs = Inputs(spark, data_dir)
    descriptions = inputs.described_catalog.select("row_order", "description")
    return find_frequent_terms(descriptions, inputs.analyzer, share, error)


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per month and overall."""
    inputs = Inputs(spark, data_dir)
    movie_genres = materialize(inputs.movie_films.select("movie_id", "genres"))
    return estimate_genre_audience(inputs.table("ratings"), movie_genres)
