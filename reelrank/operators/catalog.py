"""Casting, filtering and joining the film catalog.

A *raw* catalog has the ``movies_metadata`` schema; a *typed* one is the output of
:func:`cast_catalog`. ``row_order`` is the unique row key, because ids can be invalid or duplicated.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import (
    finite_or_null,
    release_year,
    safe_int,
    safe_number,
    truncate_int,
)
from reelrank.functions.records import record_names
from reelrank.functions.text import description
from reelrank.operators.partitioning import lookup_join
from reelrank.operators.ranking import first_per_key, number_rows

FILM_COLUMNS = (
    "title",
    "genres",
    "year",
    "overview",
    "tagline",
    "popularity",
    "vote_average",
    "vote_count",
)


def cast_catalog(raw_df: DataFrame) -> DataFrame:
    """Cast ``id`` and the film columns to their types, preserving all rows and other columns."""
    return fill_defaults(raw_df).withColumns(_typed_columns())


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "id": safe_int(F.col("id")),
        "genres": record_names(F.col("genres")),
        "year": release_year(F.col("release_date")),
        "popularity": safe_number(F.col("popularity")),
        "vote_average": finite_or_null(F.col("vote_average")),
    }


def fill_defaults(catalog: DataFrame) -> DataFrame:
    """Fill missing vote counts with 0 and missing taglines with an empty string."""
    return catalog.fillna({"vote_count": 0, "tagline": ""})


def drop_invalid_ids(typed_df: DataFrame) -> DataFrame:
    """Drop typed rows with a null id."""
    return typed_df.filter(F.col("id").isNotNull())


def filter_invalid_ids(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that :func:`drop_invalid_ids` would drop after casting."""
    return raw_df.filter(safe_int(F.col("id")).isNull())


def deduplicate_films(typed_df: DataFrame) -> DataFrame:
    """Keep the first row in source order for each valid id."""
    return first_per_key(drop_invalid_ids(typed_df), ["id"], ["row_order"])


def filter_min_votes(
    catalog: DataFrame, min_votes: int, strict: bool = False
) -> DataFrame:
    """Keep rows with at least ``min_votes`` votes (more if ``strict``), treating null as 0.

    The stored column is compared directly to allow predicate pushdown to the Parquet scan.
    """
    threshold = min_votes + 1 if strict else min_votes
    qualifies = F.col("vote_count") >= threshold
    return catalog.filter(
        qualifies | F.col("vote_count").isNull() if threshold <= 0 else qualifies
    )


def filter_not_null(catalog: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return catalog.dropna(subset=list(columns))


def filter_genre(typed_df: DataFrame, genre: str) -> DataFrame:
    """Keep rows whose ``genres`` contain an exact match for ``genre``."""
    return typed_df.filter(F.array_contains("genres", genre))


def explode_genre_entries(typed_df: DataFrame) -> DataFrame:
    """Explode genres into rows numbered from 1. A film with no genres keeps one row numbered 0."""
    entries = typed_df.select(
        "*", F.posexplode_outer("genres").alias("genre_no", "genre")
    )
    genre_no = F.coalesce(F.col("genre_no") + 1, F.lit(0))
    return entries.withColumn("genre_no", genre_no).drop("genres")


def explode_distinct_genres(typed_df: DataFrame) -> DataFrame:
    """Explode genres into one row per film and distinct ``genre``."""
    return typed_df.withColumn("genre", F.explode(F.array_distinct("genres"))).drop(
        "genres"
    )


def link_ids(links: DataFrame) -> DataFrame:
    """Return the distinct catalog ids referenced by ``links``."""
    return drop_invalid_ids(film_links(links)).select("id").distinct()


def film_links(links: DataFrame) -> DataFrame:
    """Map each ``movie_id`` to its catalog ``id``, which may be null."""
    return links.select("movie_id", truncate_int(F.col("tmdb_id")).alias("id"))


def restrict_to_links(typed_df: DataFrame, links: DataFrame) -> DataFrame:
    """Semi-join to ``links`` on id. Duplicate ids are kept, and duplicate links add no rows."""
    return lookup_join(typed_df, link_ids(links), "id", "left_semi")


def movie_films(typed_df: DataFrame, links: DataFrame) -> DataFrame:
    """Join each linked ``movie_id`` to its film, using the first catalog row for each id."""
    return lookup_join(film_links(links), deduplicate_films(typed_df), "id")


def with_description(catalog: DataFrame) -> DataFrame:
    """Add the ``description`` column used to compute film similarity."""
    return catalog.withColumn(
        "description", description(F.col("overview"), F.col("tagline"))
    )


def with_position(catalog: DataFrame) -> DataFrame:
    """Add a 0-based ``position`` column in source order."""
    return number_rows(catalog, ["row_order"], "position", start=0)
