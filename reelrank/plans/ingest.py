"""Jobs that load, clean and update the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.catalog import (
    FILM_COLUMNS,
    deduplicate_films,
    drop_invalid_ids,
    film_links,
    explode_genre_entries,
    restrict_to_links,
    cast_catalog,
    filter_invalid_ids,
)
from reelrank.operators.charts import score_catalog, rank_by_score
from reelrank.operators.credits import credited_names, keyword_names, roles
from reelrank.operators.ratings import is_valid_vote, get_latest_ratings, vote_totals
from reelrank.operators.repair import merge_split_records, replace_split_records
from reelrank.operators.updates import StoredCatalog, StoredVocabulary, latest_changes
from reelrank.plans.inputs import Inputs
from reelrank.sources.deliveries import (
    LINK_COLUMNS,
    audit_csv_contents,
    parse_catalog_files,
    parse_link_files,
)
from reelrank.sources.schemas import CATALOG_COLUMNS
from reelrank.sources.storage import (
    materialize,
    resolve_output_dir,
    write_sorted,
    write_table,
)
from reelrank.sources.tables import read_table


def ingest_metadata_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered catalog CSV files as string columns, in source order.

    Writes every catalog column to ``raw_catalog`` and returns those that the recommenders use.
    """
    files = read_table(spark, data_dir, "export_files").filter(
        F.col("kind") == "metadata"
    )
    path = f"{resolve_output_dir(spark, output_dir)}/raw_catalog"
    return write_table(parse_catalog_files(files), path).select(
        "file_id",
        "record_no",
        "id",
        "title",
        "genres",
        "release_date",
        "overview",
        "tagline",
        "popularity",
        "vote_average",
        "vote_count",
    )


def ingest_links_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered link CSV files with typed ids.

    Writes ``links`` and ``link_ids``, the distinct catalog ids that can define a corpus.
    """
    folder = resolve_output_dir(spark, output_dir)
    files = read_table(spark, data_dir, "export_files").filter(F.col("kind") == "links")
    parsed_links = parse_link_files(files).withColumn(
        "usable", F.col("tmdb_id").isNotNull()
    )
    links = write_table(parsed_links, f"{folder}/links")
    write_table(
        links.filter("usable").select("tmdb_id").distinct(), f"{folder}/link_ids"
    )
    return links


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and records that ingestion would pad or truncate in each CSV file.

    Ingestion never fails on these, so use this audit to detect schema drift and malformed records.
    """
    files = read_table(spark, data_dir, "export_files")
    catalog_audit, link_audit = (
        audit_csv_contents(files.filter(F.col("kind") == kind), list(columns))
        for kind, columns in {
            "metadata": CATALOG_COLUMNS,
            "links": LINK_COLUMNS,
        }.items()
    )
    return files.select("file_id", "file_name", "kind").join(
        catalog_audit.union(link_audit), "file_id"
    )


def clean_catalog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cast the raw catalog to typed columns and quarantine rows whose id is not an integer.

    Writes valid rows to ``clean_catalog`` and invalid rows, unchanged, to ``quarantined_rows``.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    write_table(filter_invalid_ids(inputs.raw_catalog), f"{folder}/quarantined_rows")
    return write_table(clean_rows(inputs), f"{folder}/clean_catalog")


def clean_rows(inputs: Inputs) -> DataFrame:
    """Build the valid rows that :func:`clean_catalog` writes."""
    return drop_invalid_ids(inputs.catalog).select("row_order", "id", *FILM_COLUMNS)


def invalid_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog rows with a non-integer id, such as the second halves of split records."""
    return filter_invalid_ids(read_table(spark, data_dir, "movies_metadata")).select(
        "row_order", F.col("id").alias("raw_id"), "title", "genres", "release_date"
    )


def repair_split_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge catalog records that were split by a line break and return them with typed columns.

    Writes ``repaired_catalog``: the full raw catalog, with each merged record replacing its two
    fragments.
    """
    raw = read_table(spark, data_dir, "movies_metadata")
    repaired = materialize(merge_split_records(raw))
    write_table(
        replace_split_records(raw, repaired),
        f"{resolve_output_dir(spark, output_dir)}/repaired_catalog",
    )
    return cast_catalog(repaired).select(
        "row_order", "tail_row_order", "id", *FILM_COLUMNS
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film and genre; a film without genres gets one row with a null genre."""
    entries = explode_genre_entries(Inputs(spark, data_dir).catalog)
    return entries.select("row_order", "genre_no", "genre", "title")


def flatten_credits(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten the cast and crew lists into rows of film, person and job. Writes ``roles``."""
    credits = read_table(spark, data_dir, "movie_credits")
    return write_table(roles(credits), f"{resolve_output_dir(spark, output_dir)}/roles")


def current_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the vote log to the latest rating per user and movie.

    Writes ``current_ratings`` and sends out-of-range votes to ``quarantined_votes``.
    """
    votes = read_table(spark, data_dir, "ratings")
    folder = resolve_output_dir(spark, output_dir)
    write_table(votes.filter(~is_valid_vote()), f"{folder}/quarantined_votes")
    return write_table(
        get_latest_ratings(votes, count_votes=True), f"{folder}/current_ratings"
    )


def film_profiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build one record per film with its chart rank, credits, keywords and user rating statistics.

    If a user rated several movie ids linked to the same film, only the latest vote counts. Writes
    ``film_profiles``, sorted by id.
    """
    inputs = Inputs(spark, data_dir)
    ranks = rank_by_score(
        score_catalog(inputs.raw_catalog).select("row_order", "weighted_rating")
    )
    votes = inputs.table("ratings").join(
        film_links(inputs.table("links_full")), "movie_id"
    )
    rating_stats = vote_totals(
        get_latest_ratings(votes.withColumn("movie_id", F.col("id")))
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name)
        for name in ("directors", "actors", "keywords")
    )
    profiles = (
        deduplicate_films(inputs.catalog)
        .join(ranks.withColumnRenamed("rank", "chart_rank"), "row_order", "left")
        .join(credited_names(roles(inputs.table("movie_credits"))), "id", "left")
        .join(keyword_names(inputs.table("movie_keywords")), "id", "left")
        .join(rating_stats.toDF("id", "n_raters", "mean_rating"), "id", "left")
        .fillna({"n_raters": 0})
        .select(
            "id",
            "title",
            "year",
            "genres",
            "chart_rank",
            *array_cols,
            "n_raters",
            "mean_rating",
        )
    )
    return write_sorted(
        profiles, f"{resolve_output_dir(spark, output_dir)}/film_profiles", "id"
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the catalog updates into a stored catalog and return its films.

    The first run writes the initial snapshot to ``catalog``. Every run commits any changes not yet
    applied and appends updates without a valid id to ``quarantined_updates``.
    """
    inputs = Inputs(spark, data_dir)
    catalog = StoredCatalog(spark, resolve_output_dir(spark, output_dir))
    catalog.start(deduplicate_films(inputs.catalog))
    catalog.take_in(inputs.table("metadata_updates"), catalog.next_version())
    return catalog.films()


def vocabulary_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the corpus's document frequencies without refitting; return the terms that changed.

    Maintains ``catalog``, ``frequencies`` and ``document_count`` under ``corpus_vocabulary``.
    """
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir)}/corpus_vocabulary"
    links = inputs.table("links_small")
    corpus = StoredCatalog(spark, folder)
    corpus.start(deduplicate_films(restrict_to_links(inputs.catalog, links)))
    changes = restrict_to_links(latest_changes(inputs.table("metadata_updates")), links)
    corpus.merge(changes, corpus.next_version())
    vocabulary = StoredVocabulary(spark, folder, inputs.analyzer)
    vocabulary.catch_up(corpus)
    return vocabulary.drift()
