"""Remove boilerplate lines that appear on many distinct sites. Runs entirely in the JVM."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.binding import evaluate_once
from reelrank.llm.batches import build_row_key
from reelrank.operators.partitioning import lookup_join
from reelrank.sources.storage import materialize, temporary_tables

_TRIM_CHARS = " \t\r\f\v"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6
# Two texts are near-duplicates if they share at least this fraction of their lowest bigram hashes.
_SAMPLED_PAIRS, _COPY_SHARE = 32, 0.6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every text.

    Texts are split on line feeds, and lines are trimmed and compared by a 64-bit hash. Blank lines
    are preserved. Each site counts once per line, and all null sites count as a single site.

    With ``copies_count_once``, exact and near-duplicates of the most common text containing a line
    also count as a single site. A widely syndicated article then keeps its body, so downstream
    deduplication can retain one copy, but still loses the lines it shares with unrelated texts.

    All rows are preserved, including those with null or duplicate ids. Adds ``n_lines`` and
    ``n_removed_lines``, overwriting existing columns with those names. Null texts stay null and,
    like empty texts, have zero lines. A text containing only boilerplate becomes empty. Empty input
    produces empty output.
    """
    key = build_row_key(id_col, text_col)
    with temporary_tables(docs.sparkSession) as persist_result:
        lines = materialize(hash_lines(docs, key, text_col, site_col))
        boilerplate = materialize(find_boilerplate_lines(lines, min_sites, sketch_bits))
        if copies_count_once:
            candidate_lines = lines.join(boilerplate, "line", "left_semi")
            lines = _merge_duplicate_sites(candidate_lines, docs.select(key, text_col))
            boilerplate = materialize(
                find_boilerplate_lines(lines, min_sites, sketch_bits)
            )
        removals = persist_result(
            lines.join(boilerplate, "line", "left_semi")
            .groupBy("key")
            .agg(F.collect_set("place").alias("places"))
        )
    joined = docs.select(key.alias("key"), F.struct("*").alias("doc")).join(
        removals, "key", "left"
    )
    text = F.col("doc")[text_col]
    removed_positions = F.coalesce("places", F.array())
    with_lines = joined.withColumn("lines", _split_lines(text))
    n_lines = F.when(text != "", F.size("lines")).otherwise(0)
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_positions
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    updated_columns = {
        text_col: F.when(F.size(removed_positions) > 0, cleaned_text).otherwise(text),
        "n_lines": n_lines.cast("long"),
        "n_removed_lines": F.size(removed_positions).cast("long"),
    }
    columns = {name.lower(): F.col("doc")[name].alias(name) for name in docs.columns}
    columns |= {
        name.lower(): value.alias(name) for name, value in updated_columns.items()
    }
    return with_lines.select(*columns.values())


def hash_lines(docs: DataFrame, key: Column, text_col: str, site_col: str) -> DataFrame:
    """Return ``(key, site, place, line)`` for each non-blank line, where ``line`` is its hash."""
    lines = docs.select(
        key.alias("key"),
        F.col(site_col).alias("site"),
        F.posexplode(_split_lines(F.col(text_col))).alias("place", "line"),
    )
    trimmed = F.btrim("line", F.lit(_TRIM_CHARS))
    return lines.filter(trimmed != "").withColumn("line", F.xxhash64(trimmed))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``(line, n_sites, is_exact)`` for lines found on at least ``min_sites`` sites.

    ``lines`` is the output of :func:`hash_lines`. Each task emits at most one HyperLogLog sketch of
    ``2 ** sketch_bits`` registers per line, regardless of the number of sites. Exact counts are
    computed only for lines whose estimate is within the error margin of the threshold.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    n_sites = F.col("n_sites")
    estimates = materialize(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(sketch).alias("n_sites"))
        .filter(n_sites >= min_sites - margin)
    )
    is_above_margin = n_sites > min_sites + margin
    exact_counts = (
        lines.join(estimates.filter(~is_above_margin), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct(F.struct("site")).alias("n_sites"))
        .filter(n_sites >= min_sites)
    )
    approx_counts = estimates.filter(is_above_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", F.lit(True)))


def _merge_duplicate_sites(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Reassign near-duplicates of each line's representative text to that text's site.

    Most duplicates of a text share its minimum hash, so the representative is chosen from the
    line's largest group by that hash. Each text is compared only with the representative, avoiding
    an all-pairs comparison.
    """
    keyed = texts.toDF("key", "text")
    signatures = materialize(
        keyed.select("key", _sample_bigram_hashes(F.col("text")).alias("sample"))
    )
    candidate_signatures = signatures.join(
        lines.select("key").distinct(), "key"
    ).distinct()
    occurrences = materialize(lookup_join(lines, candidate_signatures, "key"))
    site_signature = F.struct("site", "sample")
    representatives = (
        occurrences.groupBy("line", F.col("sample")[0])
        .agg(
            F.count("*").alias("n"),
            F.min_by(site_signature, F.xxhash64("key", "site")).alias("model"),
        )
        .groupBy("line")
        .agg(F.max(F.struct("n", "model")).model.alias("model"))
    )
    n_shared = F.size(F.array_intersect("sample", "model.sample"))
    is_duplicate = n_shared >= _COPY_SHARE * F.greatest(
        F.size("sample"), F.size("model.sample")
    )
    site = F.when(is_duplicate, F.col("model.site")).otherwise(F.col("site"))
    return materialize(
        lookup_join(occurrences, representatives, "line")
        .withColumn("site", site)
        .select(*lines.columns)
    )


def _sample_bigram_hashes(text: Column) -> Column:
    """Return the lowest distinct hashes of a text's word bigrams (a bottom-k MinHash signature)."""

    def hash_bigrams(words: Column) -> Column:
        return F.transform(words, lambda word, pos: F.hash(word, F.get(words, pos + 1)))

    sorted_hashes = F.sort_array(
        F.array_distinct(evaluate_once(F.split(text, r"\s+"), hash_bigrams))
    )
    return F.slice(sorted_hashes, 1, _SAMPLED_PAIRS)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
