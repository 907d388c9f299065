"""Match user-supplied patterns to film titles without a cross join.

Each pattern is joined to candidate titles on an n-gram that every match must contain, and only the
candidates are evaluated. Each evaluation has bounded cost and depends only on pattern and title.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.patterns import (
    match_each_title,
    fold_case,
    passes_prefilter,
    required_texts,
    title_matches,
)
from reelrank.operators.partitioning import (
    replicate_rows,
    lookup_join,
    salt_for_key,
    spread,
)
from reelrank.sources.storage import materialize, ship_package, write_table

# Titles are indexed by character n-grams of these lengths. Every title contains the empty n-gram.
_GRAM_LENGTHS = (0, 1, 2, 3, 4, 6, 8, 12, 16)
# Number of candidate n-grams for a pattern's join key. Any one of them finds every match.
_KEY_CHOICES = 6
_TITLES_PER_SALT = 2000
# Titles are searched in source-order ranges, with this initial size and growth factor.
_FIRST_RANGE, _RANGE_GROWTH = 20_000, 16


@dataclass(frozen=True, eq=False)
class TitleIndex:
    """N-gram index of each distinct ``title``, with its first ``row_order`` and ``gram`` hashes."""

    titles: DataFrame
    grams: DataFrame

    @classmethod
    def of(cls, films: DataFrame) -> Self:
        """Build an index from a table with ``row_order`` and ``title`` columns."""
        titled_films = films.filter(F.col("title").isNotNull())
        titles = titled_films.groupBy("title").agg(
            F.min("row_order").alias("row_order")
        )
        return cls(titles, _title_grams(titles))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by :meth:`save`."""
        return cls(
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("titles", "title_grams")
            )
        )

    def save(self, folder: str) -> Self:
        """Write the index under ``folder`` and return the stored index."""
        titles = write_table(self.titles, f"{folder}/titles")
        return TitleIndex(
            titles, write_table(_title_grams(titles), f"{folder}/title_grams")
        )

    def resolve(self, requests: DataFrame) -> DataFrame:
        """Add a ``status`` and the first match's ``seed`` and ``title`` to each request.

        The status is ``invalid_pattern`` for a null or invalid regex, regardless of the titles, and
        otherwise ``ok`` or ``not_found``. A title that exceeds the backtracking step limit counts
        as a non-match, and ``is_certain`` is false if such a title precedes the result.

        Each distinct pattern is resolved once. A pattern that matches within one range of titles
        skips the remaining ranges.
        """
        ship_package(requests.sparkSession)
        deduped = spread(requests.select("pattern").distinct(), "pattern")
        patterns = materialize(
            deduped.withColumn("texts", required_texts(F.col("pattern")))
        ).dropna()
        keys, postings = _build_join_keys(patterns, self.grams)

        def search_range(pending: DataFrame, in_range: Column) -> DataFrame:
            return _find_first_matches(
                _find_candidate_matches(pending, postings.filter(in_range), self.titles)
            )

        first_range, *later_ranges = _row_order_ranges(keys, postings)
        matches = search_range(keys, first_range)
        checkpoint = None
        for in_range in later_ranges:
            checkpoint = materialize(matches, replacing=checkpoint)
            pending = keys.join(
                checkpoint.dropna(subset="first"), "pattern", "left_anti"
            )
            matches = _min_per_pattern(
                checkpoint.union(search_range(pending, in_range))
            )
        seed = F.col("first.seed")
        undecided = F.col("undecided")
        results = patterns.join(matches, "pattern", "left").select(
            "pattern",
            "first.*",
            F.when(seed.isNull(), "not_found").otherwise("ok").alias("status"),
            F.coalesce(seed < undecided, undecided.isNull()).alias("is_certain"),
        )
        invalid_defaults = {"status": "invalid_pattern", "is_certain": True}
        return lookup_join(requests, results, "pattern", "left").fillna(
            invalid_defaults
        )


def filter_matching_titles(catalog: DataFrame, pattern: str) -> DataFrame:
    """Return rows whose title contains a match for ``pattern``; raise ``ValueError`` if invalid.

    Only titles that contain a literal required by the pattern leave the JVM for regex matching.
    """
    ship_package(catalog.sparkSession)
    title = F.col("title")
    return catalog.filter(
        passes_prefilter(title, pattern) & title_matches(title, pattern)
    )


def resolve_title(corpus: DataFrame, pattern: str) -> int | None:
    """Return the ``row_order`` of the first row whose title matches ``pattern``, if any."""
    return filter_matching_titles(corpus, pattern).agg(F.min("row_order")).first()[0]


def resolve_requests(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Run :meth:`TitleIndex.resolve` on a corpus that has no stored index."""
    return TitleIndex.of(corpus).resolve(requests)


def find_unreachable_titles(corpus: DataFrame) -> DataFrame:
    """Return ``(row_order, title, reason, seed, seed_title)`` for rows not found by their title.

    The reason is ``no_title``, ``invalid_pattern``, ``not_found`` if the title matches nothing as a
    pattern, or ``same_title`` or ``other_title`` if it resolves to another row, the ``seed``.
    """
    films = materialize(corpus.select("row_order", "title"))
    pattern, seed = F.col("pattern"), F.col("seed")
    reason = (
        F.when(pattern.isNull(), "no_title")
        .when(seed.isNull(), F.col("status"))
        .when(F.col("title") == pattern, "same_title")
        .otherwise("other_title")
    )
    return (
        resolve_requests(films.toDF("row_order", "pattern"), films)
        .filter(~seed.eqNullSafe(F.col("row_order")))
        .select("row_order", pattern, reason, seed, "title")
        .toDF("row_order", "title", "reason", "seed", "seed_title")
    )


def _build_join_keys(
    patterns: DataFrame, grams: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rarest required ``gram`` per pattern alternative, and all candidates' postings."""
    candidates = _pattern_grams(patterns)
    postings = materialize(
        lookup_join(grams, candidates.select("gram").distinct(), "gram", "left_semi")
    )
    counts = postings.groupBy("gram").agg(F.count("*").alias("n_titles"))
    keys = materialize(
        lookup_join(candidates, counts, "gram", "left")
        .fillna({"n_titles": 0})
        .groupBy("pattern", "alternative")
        .agg(F.min(F.struct("n_titles", "gram")).alias("rarest"))
        .filter(F.col("rarest.n_titles") > 0)
        .select(
            "pattern",
            "rarest.gram",
            F.ceil(F.col("rarest.n_titles") / _TITLES_PER_SALT).alias("salts"),
        )
    )
    return keys, postings


def _row_order_ranges(keys: DataFrame, postings: DataFrame) -> list[Column]:
    """Return predicates for enough growing ``row_order`` ranges to cover the longest posting list."""
    (max_titles,) = keys.agg(F.zeroifnull(F.max("salts")) * _TITLES_PER_SALT).first()
    row_order = F.col("row_order")
    quantiles = []
    ranges = []
    after_previous = F.lit(True)
    while (size := _FIRST_RANGE * _RANGE_GROWTH ** len(quantiles)) < max_titles:
        quantiles.append(size / max_titles)
    bounds = (
        postings.agg(F.percentile_approx(row_order, quantiles)).first()[0]
        if quantiles
        else []
    )
    for upper_bound in sorted(set(bounds)):
        ranges.append(after_previous & (row_order <= upper_bound))
        after_previous = row_order > upper_bound
    return [*ranges, after_previous]


def _find_candidate_matches(
    keys: DataFrame, postings: DataFrame, titles: DataFrame
) -> DataFrame:
    """Join each pattern to batches of ``films`` whose titles contain one of its join keys."""
    salted_titles = (
        lookup_join(postings, keys.select("gram", "salts").distinct(), "gram")
        .join(titles, "row_order")
        .withColumn("salt", salt_for_key(F.col("salts"), "row_order"))
    )
    films = F.sort_array(
        F.collect_list(F.struct(F.col("row_order").alias("seed"), "title"))
    )
    batches = (
        spread(salted_titles, "gram", "salt")
        .groupBy("gram", "salt")
        .agg(films.alias("films"))
    )
    salted_patterns = spread(
        replicate_rows(F.col("salts"), keys, "salt"), "gram", "salt"
    )
    return salted_patterns.join(batches.hint("merge"), ["gram", "salt"])


def _find_first_matches(batches: DataFrame) -> DataFrame:
    """Return each pattern's ``first`` matching film and its first ``undecided`` row."""
    matches = F.col("matches")

    def find_first(mask: Column) -> Column:
        return F.get("films", F.array_position(mask, True).cast("int") - 1)

    results = batches.withColumn(
        "matches", match_each_title(F.col("films.title"), F.col("pattern"))
    )
    undecided = find_first(F.transform(matches, F.isnull)).seed.alias("undecided")
    return _min_per_pattern(
        results.select("pattern", find_first(matches).alias("first"), undecided)
    )


def _min_per_pattern(matches: DataFrame) -> DataFrame:
    return matches.groupBy("pattern").agg(
        *(F.min(name).alias(name) for name in matches.columns[1:])
    )


def _title_grams(titles: DataFrame) -> DataFrame:
    # Scan once per n-gram length; taking substrings by position would be quadratic in title length.
    scans = (
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{n}}}))"))
        for n in _GRAM_LENGTHS
    )
    return (
        spread(titles, "row_order")
        .select("row_order", fold_case(F.col("title")).alias("text"))
        .select(
            "row_order", F.explode(F.array_distinct(F.concat(*scans))).alias("gram")
        )
        .withColumn("gram", F.xxhash64("gram"))
    )


def _pattern_grams(patterns: DataFrame) -> DataFrame:
    text, length = F.col("text"), F.col("length")
    valid_lengths = F.filter(F.lit(list(_GRAM_LENGTHS)), lambda n: n <= F.length(text))
    stride = (F.length(text) - length) / (_KEY_CHOICES - 1)
    starts = ((stride * i + 1.5).cast("int") for i in range(_KEY_CHOICES))
    grams = F.array(*(F.xxhash64(text.substr(start, length)) for start in starts))
    return (
        patterns.select("pattern", F.posexplode("texts").alias("alternative", "text"))
        .withColumn("text", fold_case(text))
        .withColumn("length", F.array_max(valid_lengths))
        .select(
            "pattern", "alternative", F.explode(F.array_distinct(grams)).alias("gram")
        )
    )
