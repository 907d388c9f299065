"""Tests that the signature tree join matches a brute-force comparison of all shingle sets."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from reelrank.llm import jaccard_join, signature_tree
from reelrank.llm.batches import get_value_lengths
from reelrank.llm.words import build_shingle_sets
from reelrank.operators.arrays import codes, flat
from tests.llm.helpers import (
    TEXT_SCHEMA,
    find_connected_components,
    lowest,
    random_text,
    table,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts: list, percent: int = 80) -> set[tuple[int, int]]:
    sets = [
        (i, shingle_set)
        for i, shingle_set in enumerate(map(shingles, texts))
        if shingle_set
    ]
    return {
        (a, b)
        for (a, left), (b, right) in combinations(sets, 2)
        if (100 + percent) * len(left & right) >= percent * (len(left) + len(right))
    }


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(2)).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    passage = random_text(rng, 60)
    cluster_base = random_text(rng, 120)
    long_text = random_text(rng, 20_000)
    originals = [random_text(rng, rng.randint(3, 150)) for _ in range(120)]
    unique_words = [f"w{n}" for n in range(400)]
    return [
        *originals,
        *(edited(rng, text, rng.randrange(4)) for text in originals[:70]),
        *(edited(rng, cluster_base, rng.randrange(7)) for _ in range(130)),
        *(f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(40)),
        *[originals[0].upper()] * 60,
        *(" ".join(unique_words[start : start + 49]) for start in range(0, 150, 5)),
        " ".join(unique_words[300:314]),
        " ".join(unique_words[300:312]),
        " ".join(unique_words[350:363]),
        " ".join(unique_words[350:361]),
        long_text,
        edited(rng, long_text, 300),
        *[
            None,
            "",
            " \n",
            "a b",
            "A\tb\x0b",
            "a b c",
            "É",
            "é",
            "a b",
            "x " * 9,
            "x " * 5,
        ],
    ]


@pytest.mark.parametrize(("percent", "block_shingles"), [(80, 900), (55, 250_000)])
def test_groups_match_brute_force(spark, texts, percent, block_shingles):
    rows = list(zip(random.Random(1).sample(range(-50, 900), len(texts)), texts))
    rows += [rows[100], (None, texts[101]), (None, "alone"), (rows[102][0], texts[103])]
    groups = find_connected_components(
        len(rows), brute_force_similar_pairs([text for _, text in rows], percent)
    )
    docs = table(spark, f"{TEXT_SCHEMA}, key int, size int", rows)
    result = jaccard_join.find_near_duplicate_groups(
        docs, percent / 100, block_shingles=block_shingles
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (doc_id, len(shingles(text)), lowest(rows[i][0] for i in group))
        for (doc_id, text), group in zip(rows, groups)
    )


def test_pairs_and_equivalence_classes_cover_all_matches(spark, texts):
    docs = table(spark, TEXT_SCHEMA, enumerate(texts))
    pairs, classes = jaccard_join.find_similar_pairs(docs, block_shingles=3000)
    class_by_doc = dict(classes.collect())
    sets = list(map(shingles, texts))
    expected = {
        (
            *sorted([class_by_doc[a], class_by_doc[b]]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in brute_force_similar_pairs(texts)
    }
    assert len(class_by_doc) == len(texts) and all(
        (a == b) == (jaccard == 1) for a, b, jaccard in expected
    )
    assert sorted(map(tuple, pairs.collect())) == sorted(
        pair for pair in expected if pair[2] < 1
    )


@pytest.mark.parametrize("n_words", [1, 32])
@pytest.mark.parametrize("n_left", [77, None])
def test_traversal_prunes_most_pairs_without_false_negatives(texts, n_words, n_left):
    texts = sorted(
        {text for text in texts if shingles(text)}, key=lambda text: (len(text), text)
    )
    sets = build_shingle_sets(pa.array(texts), 5)
    rows = pa.table(
        {
            "shingles": sets,
            "size": get_value_lengths(sets),
            "family": pa.nulls(len(sets), "int64"),
        }
    )
    nodes = signature_tree.build_leaf_signatures(rows, codes(flat(sets)), n_words)
    chunks = signature_tree.find_candidate_pairs(
        nodes, n_left or len(texts), Fraction(4, 5)
    )
    candidates = {pair for chunk in chunks for pair in zip(*chunk)}
    true_pairs = {
        (a, b)
        for a, b in brute_force_similar_pairs(texts)
        if not n_left or a < n_left <= b
    }
    assert true_pairs and true_pairs <= candidates
    assert n_words == 1 or len(candidates) < 3 * len(true_pairs) + 50


@pytest.fixture
def n_pairs(monkeypatch) -> list[int]:
    """Record the number of block pairs that each join in a test dispatches to tasks."""
    counts = []

    def count_pairs(rows, pairs, original=jaccard_join.rows_of_pairs):
        counts.append(pairs.count())
        return original(rows, pairs)

    monkeypatch.setattr(jaccard_join, "rows_of_pairs", count_pairs)
    return counts


def test_shared_passage_does_not_inflate_block_pairs(spark, n_pairs):
    rng = random.Random(3)
    passage = random_text(rng, 174)
    suffixes = [random_text(rng, 28) for _ in range(300)]
    docs = table(
        spark,
        TEXT_SCHEMA,
        [(n, f"{passage} {suffixes[n // 2]} own{n}") for n in range(600)],
    )
    result = jaccard_join.find_near_duplicate_groups(
        docs, block_shingles=3000
    ).collect()
    assert all(row.component_id == row.doc_id // 2 * 2 for row in result)
    assert n_pairs[0] < 100


def test_deduplicates_large_cluster_with_linear_work(spark, n_pairs):
    shared_text = random_text(random.Random(2), 140)
    cluster = [(n, f"{shared_text} own{n}", "copy") for n in range(10, 1010)]
    other_rows = [
        (1, None, "a"),
        (2, None, None),
        (3, "twice", "b"),
        (None, "no id", "c"),
    ]
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, doc string",
        [*cluster, cluster[0], *other_rows, other_rows[2]],
    )
    deduplicated = jaccard_join.drop_near_duplicates(docs, block_shingles=2000)
    assert Counter(map(tuple, deduplicated.collect())) == Counter(
        [cluster[0], *other_rows]
    )
    assert n_pairs == [pytest.approx(100, abs=2)]


def test_no_documents(spark):
    assert jaccard_join.find_near_duplicate_groups(
        table(spark, TEXT_SCHEMA, [])
    ).isEmpty()
