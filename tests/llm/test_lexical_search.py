"""Tests that ranked search matches brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import lexical_search
from reelrank.llm.lexical_index import LexicalIndex, build_index
from reelrank.llm.lexical_search import SegmentSearcher, search
from tests.llm.helpers import random_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, term int, segment string"
QUERY_SCHEMA = "item_id long, text string, query int, score string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(docs: list[tuple], queries: list[tuple], k: int) -> Counter:
    doc_terms = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs = len(doc_terms)
    n_terms = sum(counts.total() for _, counts in doc_terms)
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    rows = Counter()

    def score(query_counts: Counter, term_freqs: Counter) -> int:
        length_norm = 25 + 75 * term_freqs.total() * n_docs // n_terms
        return sum(
            query_counts[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in query_counts.keys() & term_freqs.keys()
        )

    for item_id, text in set(queries):
        query_counts = Counter(terms(text))
        scored = [(doc_id, score(query_counts, counts)) for doc_id, counts in doc_terms]
        top_k = sorted(scored, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))[
            :k
        ]
        rows.update(
            (item_id, rank, *hit) for rank, hit in enumerate(top_k, 1) if hit[1] > 0
        )
    return rows


@pytest.mark.parametrize("block_terms", [100, 20_000])
def test_results_match_brute_force(spark, tmp_path, block_terms):
    rng = random.Random(1)
    texts = [f"all {random_text(rng, rng.randrange(1, 80))}" for _ in range(700)]
    texts += [texts[0]] * 350 + [
        None,
        "",
        "?! _",
        f"all {random_text(rng, 200_000)} needle",
    ]
    texts += ["all Éé x A_b\0c'D ǅ 🎬", "all éé x", "all " + "echo " * 70_000]
    docs = list(zip(rng.sample(range(-999, 9999), len(texts)), texts))
    docs += [
        docs[1],
        docs[1],
        (None, texts[2]),
        (None, "all orphan"),
        (docs[3][0], "all twin"),
    ]
    query_texts = [random_text(rng, rng.randrange(1, 30)) for _ in range(25)] + texts[
        :3
    ]
    query_texts += [
        None,
        "",
        "unheard",
        "all",
        "NEEDLE echo echo",
        "Éé X b c d",
        "orphan twin 🎬",
    ]
    queries = [
        *enumerate([*query_texts, random_text(rng, 20_000)]),
        (0, query_texts[0]),
        (1, "twin"),
        (None, "echo"),
    ]

    build_index(
        table(spark, DOCUMENT_SCHEMA, docs).repartition(3),
        f"{tmp_path}/index",
        segment_bytes=1,
    )
    index = LexicalIndex.load(spark, f"{tmp_path}/index")
    result = search(
        index, table(spark, QUERY_SCHEMA, queries), k=4, block_terms=block_terms
    )
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, result.collect())) == brute_force_search(docs, queries, 4)


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "a")]), ([(1, ""), (2, None)], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_queries_return_no_results(spark, docs, queries):
    assert search(
        build_index(table(spark, DOCUMENT_SCHEMA, docs)),
        table(spark, QUERY_SCHEMA, queries),
    ).isEmpty()


@pytest.mark.parametrize("mask_bits", [1 << 22, 30_000])
def test_prunes_most_documents_and_returns_exact_top_k(monkeypatch, mask_bits):
    rng = np.random.default_rng(2)
    term_probs = 0.9 * 0.7 ** np.arange(16)
    impacts = (rng.random((16, 20_000)) < term_probs[:, None]) * rng.integers(
        5, 9, (16, 20_000)
    )
    weights, (term_ids, doc_ids) = (
        np.ceil(-10 * np.log(term_probs)).astype(int),
        impacts.nonzero(),
    )
    searcher = SegmentSearcher(
        np.bincount(term_ids), doc_ids, impacts[term_ids, doc_ids], 20_000
    )
    scored_ids = []

    def record_scored_docs(docs, *args, original=searcher.scores):
        scored_ids.extend(docs)
        return original(docs, *args)

    monkeypatch.setattr(searcher, "scores", record_scored_docs)
    monkeypatch.setattr(lexical_search, "_MASK_BITS", mask_bits)
    top_k, scores = searcher.best(np.arange(16), weights, 10)
    expected = np.argsort(-weights @ impacts, kind="stable")[:10]
    assert (
        top_k.tolist() == expected.tolist()
        and (scores == weights @ impacts[:, expected]).all()
    )
    assert len(scored_ids) < 1000
