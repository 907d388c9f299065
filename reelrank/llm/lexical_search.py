"""Exact top-k search of a segmented index for a table of queries, using term presence masks.

A document's *mask* records which query terms it contains. Its score cannot exceed the sum of those
terms' maximum contributions, so documents with the same mask share an upper bound. Distinct masks
are evaluated in descending order of that bound, and the search stops once no remaining bound
reaches the k-th score. Most documents match only common terms and are pruned without being scored.

Spark splits the queries into blocks and joins each block to its terms' posting lists in each
segment. Each (segment, block) cell is bounded in size and emits only its top k documents per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    to_binary_array,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    build_row_key,
    get_value_lengths,
)
from reelrank.llm.lexical_index import ALL_DOCS_TERM, LexicalIndex, split_terms
from reelrank.operators.arrays import codes, flat, owners
from reelrank.operators.partitioning import broadcast_if_small, lookup_join, spread
from reelrank.operators.ranking import first_per_key, with_running_total, top_k
from reelrank.sources.storage import materialize, temporary_tables

# Maximum number of mask bits unpacked at once. Longer queries process documents in chunks.
_MASK_BITS = 1 << 22


@dataclass(frozen=True)
class Bm25:
    """Okapi BM25 in 64-bit integer arithmetic, so scores and ties do not depend on partitioning."""

    k1_tenths: int = 8
    b_percent: int = 75

    @staticmethod
    def weight(doc_freq: Column, corpus: Row) -> Column:
        """Return a term's inverse document frequency, scaled by 1,000."""
        return F.floor(1000 * F.log(F.lit(2.0 * corpus.docs + 2) / (2 * doc_freq + 1)))

    def gains(
        self, counts: np.ndarray, docs: np.ndarray, doc_lengths: np.ndarray, corpus: Row
    ):
        """Return the term frequency factor for ``counts`` in ``docs``, scaled by 1,000,000."""
        # Use arbitrary-precision Python integers so the product cannot overflow on a large corpus.
        scaled_lengths = (
            self.b_percent * doc_lengths.astype(object) * corpus.docs // corpus.terms
        )
        norms = 100 - self.b_percent + scaled_lengths.astype(np.int64)
        counts = counts.astype(np.int64)
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms[docs])


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = 20_000,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query.

    The output columns are ``(id_col, rank, <index.id_col>, score)``. Ranks start at 1, and ties are
    broken by ascending id, nulls last. Terms are weighted by their frequency in the query. A block
    holds ``block_terms`` terms plus at most one extra query; queries are never split across blocks.

    A query returns no rows if it is null, is empty or has no indexed term, or if the index is
    empty. Queries are deduplicated by id and text, so different texts with the same id, including a
    null id, are ranked separately. Other columns are ignored.
    """
    corpus = index.size
    id_type = index.lists.schema["ids"].dataType.elementType.simpleString()

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_cell_top_k(cell, k, scoring, corpus)

    with temporary_tables(queries.sparkSession) as persist_result:
        query_blocks = _assign_query_blocks(queries, block_terms, id_col, text_col)
        required_postings = broadcast_if_small(
            materialize(_get_required_postings(index, query_blocks, scoring))
        )
        cells = spread(index.lists.join(required_postings, "term"), "segment", "block")
        candidates = cells.groupBy("segment", "block").applyInArrow(
            search_cell, f"query long, id {id_type}, score long"
        )
        top_hits = top_k(
            candidates, k, [F.desc("score"), F.asc_nulls_last("id")], ["query"]
        )
        results = top_hits.join(query_blocks, "query").select(
            "key.id", "rank", top_hits["id"], "score"
        )
        return persist_result(results.toDF(id_col, "rank", index.id_col, "score"))


class SegmentSearcher:
    """Searches a subset of one segment's posting lists, using a document bitmap for each term."""

    def __init__(
        self, sizes: np.ndarray, docs: np.ndarray, gains: np.ndarray, n_docs: int
    ):
        terms = np.arange(len(sizes)).repeat(sizes)
        self.entries = terms << 32 | docs
        self.gains = gains
        self.best_gains = np.maximum.reduceat(gains, sizes_to_offsets(sizes)[:-1])
        self.bitmaps = np.zeros((len(sizes), -(-n_docs // 8)), np.uint8)
        np.bitwise_or.at(
            self.bitmaps, (terms, docs >> 3), (128 >> (docs & 7)).astype(np.uint8)
        )

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` documents for the weighted ``terms``."""
        docs = scores = np.zeros(0, np.int64)
        for doc_offset, masks, mask_ids in self._groups(terms):
            upper_bounds = masks @ (weights * self.best_gains[terms])
            order, n_evaluated = np.argsort(-upper_bounds), 0
            mask_ranks = np.argsort(order)[mask_ids]
            # Include bounds equal to the k-th score, since a tied document may have a lower id.
            while n_evaluated < (
                n_competitive := np.sum(
                    upper_bounds >= (scores[-1] if len(scores) == k else 1)
                )
            ):
                end = min(n_competitive, 4 * (n_evaluated + k))
                (candidates,) = (
                    (mask_ranks >= n_evaluated) & (mask_ranks < end)
                ).nonzero()
                exact_scores = self.scores(
                    doc_offset + candidates, masks[mask_ids[candidates]], terms, weights
                )
                docs = np.append(docs, doc_offset + candidates)
                scores = np.append(scores, exact_scores)
                top_indices = np.lexsort((docs, -scores))[
                    : min(k, np.count_nonzero(scores))
                ]
                docs = docs[top_indices]
                scores = scores[top_indices]
                n_evaluated = end
        return docs, scores

    def scores(
        self,
        docs: np.ndarray,
        masks: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute exact scores for ``docs``, probing only the posting lists that contain them."""
        doc_idx, term_idx = masks.nonzero()
        gains = np.zeros(masks.shape, np.int64)
        gains[doc_idx, term_idx] = self.gains[
            self.entries.searchsorted(terms[term_idx] << 32 | docs[doc_idx])
        ]
        return gains @ weights

    def _groups(
        self, terms: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each chunk's document offset, distinct masks and per-document mask indices."""
        stride = max(1, _MASK_BITS // (8 * len(terms)))
        for start in range(0, self.bitmaps.shape[1], stride):
            # Transpose the per-term bitmaps into per-document masks.
            masks = np.unpackbits(
                self.bitmaps[terms, start : start + stride], axis=1
            ).T.copy()
            packed = np.packbits(masks, axis=1)
            mask_ids = codes(
                to_binary_array(np.arange(len(masks) + 1) * packed.shape[1], packed)
            )
            representatives = np.zeros(mask_ids.max() + 1, np.int64)
            representatives[mask_ids] = np.arange(len(mask_ids))
            yield 8 * start, masks[representatives], mask_ids


def _assign_query_blocks(
    queries: DataFrame, block_terms: int, id_col: str, text_col: str
) -> DataFrame:
    """Materialize ``(query, block, key, terms)`` for each distinct query with at least one term."""

    def extract_terms(texts: pa.Array) -> list[pa.Array]:
        words = split_terms(texts)
        return [to_list_array(words.offsets, words.distinct.take(words.codes))]

    keyed = queries.select(
        build_row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    deduplicated = first_per_key(keyed, ["key"], ["key"])
    tokenized = map_texts(
        deduplicated, "text", extract_terms, "terms array<string>"
    ).drop("text")
    numbered = with_running_total(
        tokenized.filter(F.size("terms") > 0), [], F.size("terms"), "query"
    )
    return materialize(numbered.withColumn("block", F.expr(f"query div {block_terms}")))


def _get_required_postings(
    index: LexicalIndex, query_blocks: DataFrame, scoring: Bm25
) -> DataFrame:
    """Return ``(block, term, queries, weights)`` for each block's terms and ``ALL_DOCS_TERM``."""
    query_terms = query_blocks.select(
        "block", "query", F.explode("terms").alias("term")
    )
    distinct_terms = broadcast_if_small(
        materialize(query_terms.select("term").distinct())
    )
    weights = (
        index.lists.join(distinct_terms, "term", "left_semi")
        .groupBy("term")
        .agg(scoring.weight(F.sum("n_docs"), index.size).alias("weight"))
        .filter(F.col("weight") > 0)
    )
    query_weight = F.struct("query", (F.col("count") * F.col("weight")).alias("weight"))
    term_rows = (
        lookup_join(
            query_terms.groupBy("block", "query", "term").count(), weights, "term"
        )
        .groupBy("block", "term")
        .agg(F.collect_list(query_weight).alias("uses"))
        .select("block", "term", "uses.query", "uses.weight")
    )
    all_docs_rows = (
        query_blocks.select("block")
        .distinct()
        .select("block", F.lit(ALL_DOCS_TERM), F.array(), F.array())
    )
    return term_rows.union(all_docs_rows).toDF("block", "term", "queries", "weights")


def _search_cell_top_k(cell: pa.Table, k: int, scoring: Bm25, corpus: Row) -> pa.Table:
    """Return one segment's top ``k`` hits as ``(query, id, score)`` for each query in a block."""
    is_all_docs = pc.equal(cell["term"], ALL_DOCS_TERM)
    all_docs = cell.filter(is_all_docs)
    postings = cell.filter(pc.invert(is_all_docs))
    docs = flat(postings["docs"])
    doc_lengths = flat(all_docs["counts"])
    gains = scoring.gains(flat(postings["counts"]), docs, doc_lengths, corpus)
    searcher = SegmentSearcher(
        get_value_lengths(postings["docs"]), docs, gains, len(doc_lengths)
    )
    order = np.argsort(flat(postings["queries"]))
    queries, weights = (flat(postings[name])[order] for name in ("queries", "weights"))
    terms = owners(postings["queries"])[order]
    hits = [np.zeros((3, 0), np.int64)]
    for start, stop in pairwise(
        np.flatnonzero(np.diff(queries, prepend=-1, append=-1))
    ):
        top_docs, scores = searcher.best(terms[start:stop], weights[start:stop], k)
        hits.append([np.full(len(top_docs), queries[start]), top_docs, scores])
    query, doc, score = np.concatenate(hits, axis=1)
    ids = pc.list_flatten(all_docs["ids"]).take(doc)
    return pa.table({"query": query, "id": ids, "score": score})
