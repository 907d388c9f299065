"""Fuzzy title matching by edit distance, without a cross join of requests and titles.

Strings within the maximum edit distance always share a blocking key, so only pairs that share one
are compared.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.partitioning import lookup_join, spread
from reelrank.sources.storage import materialize

MAX_EDITS = 2
_SEGMENTS = 6
_TITLES_PER_KEY = 500


def nearest_titles(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add the closest title's ``row_order``, ``title`` and ``distance`` to each request.

    Patterns are treated as literal text, ignoring case and leading or trailing spaces. Titles with
    a Levenshtein distance above :data:`MAX_EDITS` do not match.
    """
    requests = requests.withColumn("typed", F.trim(F.lower("pattern")))
    queries = requests.select("typed").filter(F.col("typed") != "").distinct()
    titles = materialize(
        corpus.groupBy(F.trim(F.lower("title")).alias("known"))
        .agg(
            F.min("row_order").alias("row_order"),
            F.min_by("title", "row_order").alias("title"),
        )
        .filter(F.col("known") != "")
    )
    is_exact = F.col("typed") == F.col("known")
    distance = F.levenshtein("typed", "known", MAX_EDITS)
    best_matches = (
        _find_fuzzy_candidates(queries.join(titles, is_exact, "left_anti"), titles)
        .unionByName(queries.join(titles, is_exact))
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .groupBy("typed")
        .agg(F.min(F.struct("distance", "row_order", "title")).alias("best"))
        .select("typed", "best.*")
    )
    return lookup_join(requests, best_matches, "typed", "left").drop("typed")


def _find_fuzzy_candidates(queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Pair each query with the titles that share one of its blocking keys.

    A key is hot when many titles differ only in the ``rest`` it excludes, as in a long numbered
    series. Both edits must then fall in that remainder, so it is blocked again in the same way.
    """
    queries = queries.withColumns({"key": F.lit(0), "rest": F.col("typed")})
    titles = titles.withColumns({"key": F.lit(0), "rest": F.col("known")})
    pairs = []
    while True:
        queries = _with_edit_keys(
            spread(queries, "typed", "key"), list(product((-1, 0, 1), repeat=2))
        )
        titles = _with_edit_keys(spread(titles, "known", "key"), [(0, 0)])
        key_counts = titles.filter(F.length("rest") > MAX_EDITS).groupBy("key").count()
        hot_keys = materialize(
            key_counts.filter(F.col("count") > _TITLES_PER_KEY).select("key")
        )
        unskewed_titles = titles.join(hot_keys, "key", "left_anti").withColumnRenamed(
            "rest", "other"
        )
        joined = spread(queries, "key").join(unskewed_titles.hint("merge"), "key")
        matches = joined.filter(F.levenshtein("rest", "other", MAX_EDITS) >= 0)
        pairs.append(matches.drop("key", "rest", "other"))
        if hot_keys.isEmpty():
            return reduce(DataFrame.union, pairs)
        queries, titles = (
            materialize(df.join(hot_keys, "key", "left_semi").distinct())
            for df in (queries, titles)
        )


def _with_edit_keys(rows: DataFrame, length_deltas: list[tuple[int, int]]) -> DataFrame:
    """Emit a row for each blocking ``key`` that ``rest`` may share with a title's within two edits.

    When a title is split into equal segments, two edits affect at most two of them. Each key hashes
    the title length and the text outside one pair of segments; that pair becomes the new ``rest``.
    ``length_deltas`` lists how many characters longer than the title a row may be in each of them.
    """
    variants_sql = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'shift', {delta_i}, 'growth', {delta_i + delta_j})"
        for i, j in combinations(range(_SEGMENTS), MAX_EDITS)
        for delta_i, delta_j in length_deltas
    )
    text, i, j, shift, total_delta = (
        F.col(name) for name in ("rest", "i", "j", "shift", "growth")
    )
    title_length = F.length(text) - total_delta

    def get_offset(segment: Column) -> Column:
        return (segment * title_length / _SEGMENTS).cast("int")

    def extract_segment(
        segment: Column, start_shift: Column, end_shift: Column
    ) -> Column:
        start = get_offset(segment) + start_shift
        return text.substr(start + 1, get_offset(segment + 1) + end_shift - start)

    key = F.xxhash64(
        "key",
        title_length,
        i,
        j,
        F.left(text, get_offset(i)),
        text.substr(get_offset(i + 1) + shift + 1, get_offset(j) - get_offset(i + 1)),
        F.right(text, title_length - get_offset(j + 1)),
    )
    remainder = F.concat(
        extract_segment(i, F.lit(0), shift), extract_segment(j, shift, total_delta)
    )
    exploded = rows.select("*", F.inline(F.expr(f"array({variants_sql})")))
    return exploded.withColumns({"key": key, "rest": remainder}).select(*rows.columns)
