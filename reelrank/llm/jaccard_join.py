"""Exact Jaccard similarity self-join on word shingles, using dual traversal of a signature tree.

Bitmaps of unrelated documents saturate within a few levels, so a tree over an unordered corpus
would prune nothing. Three preprocessing steps select and order the leaves without introducing
false negatives:

1. Deduplicate documents with identical shingle sets into a single leaf.
2. Filter out sets in which too many shingles are known to be unique in the corpus.
3. Bucket the remaining sets by their rarest shingles, one of which similar sets must share
   (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006).

The sorted leaves are split into blocks. Spark traverses the levels above the blocks, tasks traverse
those within them, and each remaining candidate pair is verified against the actual shingles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.binding import evaluate_once
from reelrank.llm import signature_tree
from reelrank.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    build_row_key,
    get_value_lengths,
)
from reelrank.llm.signature_tree import BlockJoin, Signatures, is_similar
from reelrank.llm.traversal import (
    select_block_ids,
    apply_to_block_pairs,
    rows_of_pairs,
    prune_block_pairs,
)
from reelrank.llm.words import build_shingle_sets
from reelrank.operators.arrays import flat
from reelrank.operators.graph import find_component_roots
from reelrank.operators.partitioning import broadcast_if_small, lookup_join
from reelrank.operators.ranking import first_per_key, with_running_total
from reelrank.sources.storage import materialize, release_shuffles, temporary_tables

# Oversampling factor used to prove that more than 1 - threshold of a set's shingles are unique.
_PROBE_MARGIN = 1.4
# Bitmap width for blocks and their ancestor nodes, in 64-bit words.
_BLOCK_WORDS = 256
# Fixed per-set overhead, added to the shingle count when sizing blocks.
_SET_WEIGHT = 64
_RANGES = ("min_bucket", "max_bucket", *Signatures._fields[1:])


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = 250_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near duplicates and return ``(id_col, n_shingles, component_id)`` for every row.

    Two texts match when the Jaccard similarity of their ``width``-word shingle sets, compared by
    64-bit hash, is at least ``threshold``. ``component_id`` is the lowest id in the connected
    component. A task holds two blocks, each with ``block_shingles`` shingles plus at most one set.

    A text shorter than ``width`` words is a single shingle. Null texts and texts without words
    never match. Rows with duplicate or null ids are compared normally, but null ids are ignored
    when choosing ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    grouped = _assign_duplicate_groups(
        docs, threshold, width, block_shingles, id_col, text_col
    )
    component_ids = grouped.groupBy("group").agg(F.min("key.id").alias("component_id"))
    return lookup_join(grouped, component_ids, "group").select(
        F.col("key.id").alias(id_col), F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = 250_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row with the lowest id per group from :func:`find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated even if they have no words. Only dropped or
    duplicate keys are joined back, so the texts are not shuffled as long as those keys are few
    enough to broadcast.
    """
    grouped = _assign_duplicate_groups(
        docs, threshold, width, block_shingles, id_col, text_col
    )
    nulls_last = F.struct(F.col("key.id").isNull(), "key")
    canonical_keys = grouped.groupBy("group").agg(
        F.min_by("key", nulls_last), F.lit(0), F.lit(True)
    )
    all_keys = grouped.select(
        "key", F.lit(1).alias("n_rows"), F.lit(False).alias("wins")
    )
    affected_keys = materialize(
        all_keys.union(canonical_keys.drop("group"))
        .groupBy("key")
        .agg(F.sum("n_rows").alias("n_rows"), F.max("wins").alias("wins"))
        .filter("n_rows > 1 OR NOT wins")
    )
    keyed_docs = docs.select(
        build_row_key(id_col, text_col).alias("key"), F.struct("*").alias("doc")
    )
    deduped = keyed_docs.join(broadcast_if_small(affected_keys), "key", "anti")
    duplicate_keys = affected_keys.filter("wins")
    if not duplicate_keys.isEmpty():
        exact_duplicates = keyed_docs.join(
            broadcast_if_small(duplicate_keys), "key", "semi"
        )
        deduped = deduped.union(first_per_key(exact_duplicates, ["key"], ["key"]))
    return deduped.select("doc.*")


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs underlying :func:`find_near_duplicate_groups`.

    Documents with identical shingle sets form an equivalence class. The results are the pairs,
    ``(class_a, class_b, jaccard)``, and each row's ``(id_col, class_id)``. Exact duplicates add no
    pairs, but n distinct, mutually similar texts produce n^2 / 2, a cost that grouping avoids.
    """
    exact_threshold = _to_fraction(threshold)
    with temporary_tables(docs.sparkSession) as persist:
        members, sets = _build_leaf_sets(docs, exact_threshold, width, id_col, text_col)
        blocks = _assign_blocks(
            sets.withColumn("family", F.lit(None).cast("long")), block_shingles
        )
        pairs = apply_to_block_pairs(
            _pair_candidate_blocks(blocks, exact_threshold),
            lambda rows, n_left: BlockJoin(rows, n_left, exact_threshold).all_links(),
            "source long, target long, jaccard double",
        )
        # A pair can appear in several buckets, and only one is guaranteed to see its full overlap.
        deduped_pairs = pairs.groupBy("source", "target").agg(F.max("jaccard"))
        classes = members.select(
            F.col("key.id").alias(id_col), F.col("node").alias("class_id")
        )
        return persist(deduped_pairs.toDF("class_a", "class_b", "jaccard")), persist(
            classes
        )


def _assign_duplicate_groups(
    docs: DataFrame,
    threshold: float,
    width: int,
    block_shingles: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return a materialized ``(key, size, group)`` table with one row per document."""
    exact_threshold = _to_fraction(threshold)
    with temporary_tables(docs.sparkSession) as persist:
        members, sets = _build_leaf_sets(docs, exact_threshold, width, id_col, text_col)
        blocks = _assign_blocks(
            _assign_families(sets, exact_threshold, block_shingles), block_shingles
        )
        edges = apply_to_block_pairs(
            _pair_candidate_blocks(blocks, exact_threshold),
            lambda rows, n_left: BlockJoin(
                rows, n_left, exact_threshold
            ).spanning_edges(),
            "source long, target long",
        )
        with_roots = members.join(find_component_roots(edges), "node", "left")
        grouped = persist(
            with_roots.select("key", "size", F.coalesce("root", "node").alias("group"))
        )
    release_shuffles(docs.sparkSession)
    return grouped


def _to_fraction(threshold: float) -> Fraction:
    if not 1e-6 <= threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _build_leaf_sets(
    docs: DataFrame, threshold: Fraction, width: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node``, and ``(node, size, shingles, bucket)`` for candidate nodes."""
    texts = docs.select(
        build_row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    members, candidates = _prefilter_candidates(texts, threshold, width)
    release_shuffles(docs.sparkSession)
    sets = _find_shared_shingles(texts, candidates, threshold, width)
    release_shuffles(docs.sparkSession)
    return members, materialize(_assign_buckets(sets, threshold), replacing=sets)


def _prefilter_candidates(
    texts: DataFrame, threshold: Fraction, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``node`` for each row's shingle set, and one ``(key, node)`` per candidate set.

    Only shingles in a fixed part of the hash range are counted across documents. With a fraction
    of the full shuffle, this proves that most sets have too many unique shingles to match. All
    other sets remain candidates.
    """
    share = min(1.0, _PROBE_MARGIN * float(1 - threshold))
    summarize = partial(_summarize_shingle_sets, width=width, share=share)
    summaries = map_texts(
        texts, "text", summarize, "size long, digest binary, probes array<long>"
    )
    with temporary_tables(texts.sparkSession) as persist:
        rows = materialize(
            summaries.drop("text").withColumn("row", F.monotonically_increasing_id())
        )
        nodes = (
            rows.filter(F.col("size") > 0)
            .groupBy("digest")
            .agg(F.min("row").alias("node"))
        )
        members = persist(
            lookup_join(rows.drop("probes"), nodes, "digest", "left").select(
                "key", "size", "row", F.coalesce("node", "row").alias("node")
            )
        )
        unique_counts = (
            rows.select("row", F.explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("row").alias("row"), F.count("*").alias("n_rows"))
            .filter(F.col("n_rows") == 1)
            .groupBy("row")
            .agg(F.count("*").alias("private"))
        )
        candidates = persist(
            members.filter((F.col("row") == F.col("node")) & (F.col("size") > 0))
            .join(unique_counts, "row", "left")
            .filter(
                F.col("size") - F.zeroifnull("private")
                >= _min_required_overlap(threshold)
            )
            .select("key", "node")
        )
    return members, candidates


def _summarize_shingle_sets(texts: pa.Array, width: int, share: float) -> list:
    sets = build_shingle_sets(texts, width)
    shingles = flat(sets)
    offsets = sets.offsets.to_numpy()
    digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
    is_probe = shingles & 0xFFFF < share * 0x10000
    probes = to_list_array(sizes_to_offsets(is_probe)[offsets], shingles[is_probe])
    return [get_value_lengths(sets), pa.array(digests, pa.binary()), probes]


def _find_shared_shingles(
    texts: DataFrame, candidates: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return ``(node, size, shingles, anchors)`` for sets overlapping enough with other candidates.

    ``shingles`` holds the shared shingles, rarest first. A shingle's anchor is the lowest node that
    contains it. ``anchors`` covers a prefix long enough that any two similar sets share an anchor.
    """
    candidate_texts = first_per_key(
        texts.join(broadcast_if_small(candidates), "key"), ["node"], ["node"]
    )
    shingled = map_texts(
        candidate_texts.select("node", "text"),
        "text",
        lambda batch: [build_shingle_sets(batch, width)],
        "shingles array<long>",
    )
    with temporary_tables(texts.sparkSession) as persist:
        postings = materialize(shingled.drop("text")).select(
            "node",
            F.size("shingles").cast("long").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        shared_shingles = materialize(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("n_sets"), F.min("node").alias("anchor"))
            .filter(F.col("n_sets") > 1)
        )
        rarest_first = F.sort_array(
            F.collect_list(F.struct("n_sets", "shingle", "anchor"))
        )
        prefix_length = (F.size("shared") - _min_required_overlap(threshold) + 1).cast(
            "int"
        )
        anchors = evaluate_once(
            F.slice("shared.anchor", 1, prefix_length), _get_anchor_starts
        )
        return persist(
            postings.join(shared_shingles, "shingle")
            .groupBy("node", "size")
            .agg(rarest_first.alias("shared"))
            .filter(prefix_length > 0)
            .select(
                "node",
                "size",
                F.col("shared.shingle").alias("shingles"),
                anchors.alias("anchors"),
            )
        )


def _get_anchor_starts(anchors: Column) -> Column:
    """Return ``(anchor, start)`` per distinct anchor; ``start`` is its 1-based first position."""
    return F.transform(
        F.array_distinct(anchors),
        lambda anchor: F.struct(
            anchor.alias("anchor"), F.array_position(anchors, anchor).alias("start")
        ),
    )


def _min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of ``size`` must share with a match."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _assign_families(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """In each bucket larger than a block, assign a ``family`` to the sets that match its pivot.

    Family members need not be compared with each other, so a large cluster of near duplicates takes
    linear work. The pivot is the set with the highest fraction of shared shingles. It is excluded
    from the family so that it is still compared with every member.
    """
    pivots = (
        sets.groupBy("bucket")
        .agg(
            F.max_by("node", F.size("shingles") / F.col("size")).alias("node"),
            F.sum(_get_set_weight()).alias("weight"),
        )
        .filter(F.col("weight") > block_shingles)
        .join(sets, ["bucket", "node"])
        .select("bucket", F.struct("node", "size", "shingles").alias("pivot"))
    )
    overlap = F.size(F.array_intersect("shingles", "pivot.shingles")).cast("long")
    matches_pivot = is_similar(overlap, F.col("size"), F.col("pivot.size"), threshold)
    family = F.when(
        (F.col("node") != F.col("pivot.node")) & matches_pivot, F.col("pivot.node")
    )
    return sets.join(materialize(pivots), "bucket", "left").select(
        *sets.columns, family.alias("family")
    )


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Add each set's cumulative weight in tree order (``place``) and its ``block``."""
    with temporary_tables(sets.sparkSession) as persist:
        ordered = with_running_total(
            sets, ["bucket", "family", "size", "node"], _get_set_weight(), "place"
        )
        return persist(
            ordered.withColumn("block", F.expr(f"place div {block_shingles}"))
        )


def _get_set_weight() -> Column:
    return F.size("shingles") + _SET_WEIGHT


def _assign_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(node, size, shingles, bucket)`` such that sets sharing an anchor share a bucket.

    Anchors early enough in a set to allow a match with an equal-sized set use the lowest such
    anchor as their bucket id, so most sets need only one bucket. Each set keeps only the suffix
    starting at its first shingle for the bucket, because a pair that shares a rarer shingle is
    compared in that shingle's bucket.
    """

    def is_early_anchor(anchor_entry: Column) -> Column:
        n_remaining = F.size("shingles") - anchor_entry.start + 1
        return is_similar(n_remaining, F.col("size"), F.col("size"), threshold)

    anchor_entry = F.col("claim")
    anchor_entries = materialize(
        sets.withColumn(
            "lowest", F.array_min(F.filter("anchors", is_early_anchor).anchor)
        )
        .withColumn("claim", F.explode("anchors"))
        .select(
            "node",
            "claim.*",
            F.when(is_early_anchor(anchor_entry), F.col("lowest")).alias("lowest"),
        )
    )
    anchor_buckets = (
        anchor_entries.groupBy("anchor")
        .agg(
            F.coalesce(F.min("lowest"), "anchor").alias("bucket"),
            F.count("*").alias("n_sets"),
        )
        .filter(F.col("n_sets") > 1)
    )
    bucketed = lookup_join(anchor_entries, anchor_buckets, "anchor")
    suffix_starts = bucketed.groupBy("node", "bucket").agg(
        F.min("start").alias("start")
    )
    suffix = F.slice("shingles", F.col("start").cast("int"), F.size("shingles"))
    return sets.join(suffix_starts, "node").select(
        "node", "size", suffix.alias("shingles"), "bucket"
    )


def _pair_candidate_blocks(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets of each block pair that is not pruned by the upper levels of the tree."""
    schema = "block long, bitmap array<long>, " + ", ".join(
        f"{name} long" for name in _RANGES
    )
    merge_exprs = [
        (F.min if name.startswith("min") else F.max)(name).alias(name)
        for name in _RANGES
    ]
    merge_exprs.append(_union_bitmaps(F.collect_list("bitmap")).alias("bitmap"))

    def is_candidate_pair(a: Column, b: Column) -> Column:
        bit_counts = F.zip_with(
            a.bitmap, b.bitmap, lambda x, y: F.bit_count(x.bitwiseAND(y))
        )
        common_bits = F.aggregate(bit_counts, F.lit(0), lambda acc, bits: acc + bits)
        buckets_overlap = a.max_bucket >= b.min_bucket
        return buckets_overlap & signature_tree.may_link(a, b, common_bits, threshold)

    pairs = prune_block_pairs(
        blocks.mapInArrow(_compute_block_signatures, schema),
        merge_exprs,
        is_candidate_pair,
    )
    paired = rows_of_pairs(
        blocks, select_block_ids(pairs, F.col("right.min_bucket").alias("common"))
    )
    # For two different blocks, only the one bucket they share needs to be compared.
    return paired.filter(
        (F.col("left") == F.col("right")) | (F.col("bucket") == F.col("common"))
    )


def _compute_block_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a signature node for each run of consecutive sets in the same block."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        buckets = batch["bucket"].to_numpy()
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        nodes = signature_tree.build_leaf_signatures(
            batch, flat(batch["shingles"]), _BLOCK_WORDS
        ).merged(starts)
        bitmaps = to_list_array(
            np.arange(len(starts) + 1) * _BLOCK_WORDS, nodes.bitmap.ravel()
        )
        bucket_ranges = np.minimum.reduceat(buckets, starts), np.maximum.reduceat(
            buckets, starts
        )
        yield pa.record_batch(
            [blocks[starts], bitmaps, *bucket_ranges, *nodes[1:]],
            ["block", "bitmap", *_RANGES],
        )


def _union_bitmaps(bitmaps: Column) -> Column:
    def bitwise_or(acc: Column, bitmap: Column) -> Column:
        return F.zip_with(acc, bitmap, lambda x, y: x.bitwiseOR(y))

    return F.aggregate(
        bitmaps, F.array_repeat(F.lit(0).cast("long"), _BLOCK_WORDS), bitwise_or
    )
