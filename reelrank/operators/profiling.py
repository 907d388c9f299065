"""Data profiling and data quality audits for a loaded catalog."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import finite_or_null, safe_int
from reelrank.functions.records import record_list_status, record_names
from reelrank.operators.catalog import drop_invalid_ids, film_links, with_position
from reelrank.operators.charts import Priors
from reelrank.operators.partitioning import lookup_join
from reelrank.operators.quantiles import exact_quantiles
from reelrank.operators.ranking import number_rows, top_k

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14

# Rows with the same id are the same version if these raw columns are equal.
VERSION_COLUMNS = (
    "title",
    "genres",
    "release_date",
    "overview",
    "tagline",
    "popularity",
    "vote_average",
    "vote_count",
)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_cols``."""
    return df.agg(F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols"))


def table_shapes(tables: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Return the :func:`table_shape` of each table, with the table name in ``label_col``."""
    shapes = (
        table_shape(df).select(F.lit(name).alias(label_col), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, shapes)


def count_where(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Count the rows matching each condition in a single scan, returning one row."""
    return df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def preview(catalog: DataFrame, n: int | None) -> DataFrame:
    """Return the first ``n`` rows (all if None) in source order, with a 0-based ``position``."""
    if n is None:
        return with_position(catalog).orderBy("position")
    first_rows = top_k(catalog, n, ["row_order"], rank="position")
    return first_rows.withColumn("position", F.col("position") - 1)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type and non-null count, excluding NaN and infinity."""
    counts = [
        F.count(finite_or_null(df[name]) if data_type == "double" else df[name])
        for name, data_type in df.dtypes
    ]
    totals = df.agg(F.count("*").alias("n_rows"), F.array(*counts).alias("counts"))
    names, data_types = (F.lit(list(values)) for values in zip(*df.dtypes))
    position = F.col("place")
    return totals.select(
        "n_rows", F.posexplode("counts").alias("place", "non_null")
    ).select(
        names[position].alias("column_name"),
        (position + 1).alias("column_no"),
        data_types[position].alias("data_type"),
        "n_rows",
        "non_null",
    )


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    aggregates = (
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    values = _unpivot(df, columns)
    return exact_quantiles(
        values, "value", QUARTILES, ["column_name"], aggregates
    ).select("column_name", "n", "mean", "stddev", "min_value", *QUARTILES, "max_value")


def summarize_approximately(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max, plus approximate quantiles and cardinality, in one pass."""
    probabilities = QUARTILES | {"q95": 0.95}
    value = F.col("value")
    hll_sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
    )
    stats = (
        _unpivot(df, columns)
        .groupBy("column_name")
        .agg(
            F.count(value).alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.percentile_approx(value, list(probabilities.values()), 2000).alias(
                "quantiles"
            ),
            F.hll_sketch_estimate(hll_sketch).alias("n_distinct"),
        )
    )
    quantiles = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(probabilities)
    )
    return stats.select(
        "column_name", "n", "min_value", "max_value", *quantiles, "n_distinct"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over pairwise-complete rows."""

    def build_corr_expr(a: str, b: str) -> Column:
        # On a constant column, ``corr`` raises in ANSI mode or returns floating-point noise.
        non_null = f"FILTER (WHERE `{a}` + `{b}` IS NOT NULL)"
        has_variance = " AND ".join(
            f"min(`{name}`) {non_null} < max(`{name}`) {non_null}" for name in (a, b)
        )
        stddev_product = f"stddev_pop(`{a}`) {non_null} * stddev_pop(`{b}`) {non_null}"
        ratio = (
            "1" if a == b else f"try_divide(covar_pop(`{a}`, `{b}`), {stddev_product})"
        )
        corr = f"if({has_variance}, least(greatest({ratio}, -1D), 1D), NULL)"
        return F.expr(f"named_struct('n_rows', count(*) {non_null}, 'corr', {corr})")

    pairs = list(combinations_with_replacement(sorted(columns), 2))
    pair_stats = F.array(*(build_corr_expr(a, b) for a, b in pairs))
    matrix_entries = (
        F.struct(
            F.lit(a).alias("col_a"),
            F.lit(b).alias("col_b"),
            F.col("measures")[pairs.index((min(a, b), max(a, b)))].alias("measure"),
        )
        for a, b in product(columns, repeat=2)
    )
    return (
        _cast_to_double(df, columns)
        .agg(pair_stats.alias("measures"))
        .select(F.inline(F.array(*matrix_entries)))
        .select("col_a", "col_b", "measure.*")
    )


def vote_count_histogram(catalog: DataFrame, max_votes: int) -> DataFrame:
    """Return the number of films and their mean rating for each vote count up to ``max_votes``."""
    return (
        catalog.filter(F.col("vote_count") <= max_votes)
        .groupBy("vote_count")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("vote_average").alias("n_rated"),
            F.avg("vote_average").alias("mean_rating"),
        )
    )


def summarize_genres(catalog: DataFrame, priors: Priors) -> DataFrame:
    """Count films and chart candidates per genre, numbering genres by first occurrence."""
    qualifies = (F.col("vote_count") >= (priors.m or 0)) & F.col(
        "vote_average"
    ).isNotNull()
    genres = (
        catalog.select(
            "*", F.posexplode(F.array_distinct("genres")).alias("place", "genre")
        )
        .groupBy("genre")
        .agg(
            F.min(F.struct("row_order", "place")).alias("appearance"),
            F.count("*").alias("n_rows"),
            F.count("id").alias("n_valid_id"),
            F.count_if(qualifies).alias("n_qualified"),
        )
    )
    return number_rows(genres, ["appearance"], "first_seen").select(
        "genre", "first_seen", "n_rows", "n_valid_id", "n_qualified"
    )


def decode_record_lists(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the parse status and extracted names for each catalog row and record-list column."""
    text = F.col("text")
    return raw_df.unpivot("row_order", list(columns), "column_name", "text").select(
        "row_order",
        "column_name",
        record_list_status(text).alias("status"),
        record_names(text).alias("names"),
    )


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return the ids that occur in multiple rows, with the number of distinct versions of each."""
    votes = F.coalesce("vote_count", F.lit(0))
    # Hash the version columns to avoid shuffling the full text.
    version_hash = F.unhex(F.sha2(F.to_json(F.struct(*VERSION_COLUMNS)), 256))
    # Adding zero normalizes -0.0 to 0.0.
    df = raw_df.withColumns(
        {"id": safe_int(F.col("id")), "vote_average": F.col("vote_average") + 0}
    )
    return (
        drop_invalid_ids(df)
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_order").alias("first_row_order"),
            F.count_distinct(version_hash).alias("n_versions"),
            F.min(votes).alias("min_votes"),
            F.max(votes).alias("max_votes"),
        )
        .filter(F.col("n_rows") > 1)
    )


def audit_links(
    links: DataFrame, links_subset: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report each link's catalog matches and whether it also appears in ``links_subset``."""
    targets = film_links(links)
    films = (
        drop_invalid_ids(catalog)
        .groupBy("id")
        .agg(F.count("*").alias("n_matches"), F.min("row_order").alias("row_order"))
    )
    link_counts = (
        drop_invalid_ids(targets).groupBy("id").agg(F.count("*").alias("n_links"))
    )
    subset_flags = links_subset.select("movie_id", F.lit(True).alias("in_small"))
    n_matches = F.col("n_matches")
    status = (
        F.when(F.col("id").isNull(), "no_id")
        .when(n_matches == 0, "unmatched")
        .when(n_matches == 1, "ok")
        .otherwise("ambiguous")
    )
    return (
        lookup_join(targets, link_counts.join(films, "id", "left"), "id", "left")
        .join(subset_flags, "movie_id", "left")
        .fillna({"in_small": False, "n_matches": 0, "n_links": 0})
        .select(
            "movie_id",
            F.col("id").alias("film_id"),
            "in_small",
            "n_matches",
            "row_order",
            "n_links",
            status.alias("status"),
        )
    )


def _cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns)
    )


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``(column_name, value)``, adding a null row so every column always appears."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    padded = _cast_to_double(df, columns).unionByName(
        null_row, allowMissingColumns=True
    )
    return padded.unpivot([], list(columns), "column_name", "value")
