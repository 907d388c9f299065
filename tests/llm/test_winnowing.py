"""Test winnowing against a reference implementation and check its shared-passage guarantee."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reelrank.llm import winnowing
from tests.helpers import get_physical_plan
from tests.llm.helpers import random_text, table

UINT64_MASK = 2**64 - 1


def rotated(value: int, bits: int) -> int:
    value &= UINT64_MASK
    return (value << bits | value >> (64 - bits)) & UINT64_MASK


def rolling_hashes(word_hashes: list[int], k: int) -> list[int]:
    """Return the signed 64-bit rolling hash of each run of ``k`` consecutive words."""
    value = 0
    hashes = []
    word_hashes = word_hashes + [0] * (k - len(word_hashes))
    for pos, incoming in enumerate(word_hashes):
        outgoing = word_hashes[pos - k] if pos >= k else 0
        value = rotated(value, 1) ^ rotated(outgoing, k) ^ incoming & UINT64_MASK
        hashes.append(value - (value >> 63 << 64))
    return hashes[k - 1 :]


def window_minima(hashes: list[int], window: int) -> list[tuple[int, int]]:
    starts = range(max(len(hashes) - window + 1, 1)) if hashes else []
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    selected = {
        min(positions, key=lambda pos: (hashes[pos] >> 32, -pos))
        for positions in windows
    }
    return [(hashes[pos], pos) for pos in sorted(selected)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 5), (3, 7)])
def test_fingerprints_match_reference_implementation(spark, k, window):
    rng = random.Random(3)
    texts = [random_text(rng, n) for n in (*range(1, 16), 400)]
    texts += ["same " * 29 + "same", " ".join(rng.choices("ab", k=200))]
    docs = table(spark, "text string", zip(texts))
    word_hashes = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    for hashes, actual in docs.select(
        word_hashes, winnowing.winnow(F.col("text"), k, window)
    ).collect():
        assert list(map(tuple, actual)) == window_minima(
            rolling_hashes(hashes, k), window
        )


def test_shared_twelve_word_passage_is_always_detected_at_correct_offset(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(200):
        passage, offsets = random_text(rng, 12), (rng.randrange(30), rng.randrange(30))
        rows.append(
            (
                *(
                    f"{random_text(rng, n)} {passage} {random_text(rng, n // 2)}"
                    for n in offsets
                ),
                *offsets,
            )
        )
    docs = table(spark, "a string, b string, in_a int, in_b int", rows)
    fingerprints_df = docs.select(
        winnowing.winnow(docs.a), winnowing.winnow(docs.b), "in_a", "in_b"
    )
    for fingerprint_a, fingerprint_b, offset_a, offset_b in fingerprints_df.collect():
        assert {(h, pos - offset_a) for h, pos in fingerprint_a} & {
            (h, pos - offset_b) for h, pos in fingerprint_b
        }


def test_jaccard_similarity_ignores_formatting_and_reflects_edits(spark):
    rng = random.Random(5)
    first, second, third = (random_text(rng, 600) for _ in range(3))
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(900))
    pairs = [
        (first, first.upper().replace(" ", " ,\n")),
        (None, ""),
        ("🎬", "!?"),
        (first, second),
        (first, ""),
        (f"{first} {second}", f"{first} {third}"),
        (cjk_text[:600], cjk_text[300:]),
    ]
    docs = table(spark, "a string, b string", pairs)
    similarity_df = docs.select(
        winnowing.jaccard_similarity(winnowing.winnow(docs.a), winnowing.winnow(docs.b))
    )
    one_third = pytest.approx(1 / 3, abs=0.07)
    assert [row[0] for row in similarity_df.collect()] == [
        1,
        1,
        0,
        0,
        0,
        one_third,
        one_third,
    ]


def test_fingerprints_every_row_without_python_udf_or_shuffle(spark):
    texts = [None, "", "twice", "twice", random_text(random.Random(6), 200_000)]
    docs = table(spark, "text string, fingerprint int", zip(texts)).coalesce(1)
    result = winnowing.fingerprint_documents(docs)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    actual = [
        row[0]
        for row in result.select(
            winnowing.format_fingerprint(result.fingerprint)
        ).collect()
    ]
    assert (
        actual[:2] == ["", ""]
        and actual[2] == actual[3]
        and re.fullmatch("[0-9A-F]+:0", actual[2])
    )
    assert int(actual[4].rpartition(":")[2]) >= 200_000 - 12
    assert winnowing.fingerprint_documents(docs.limit(0)).isEmpty()
