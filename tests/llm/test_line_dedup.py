"""Tests that a line is removed if and only if it appears on enough distinct sites."""

import random
import re
from collections import Counter, defaultdict

from reelrank.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.helpers import get_physical_plan
from tests.llm.helpers import random_text, table

SCHEMA = (
    "doc_id long, text string, source string, key string, lines int, n_lines string"
)


def test_removes_only_lines_meeting_min_sites(spark):
    long_text = "\n".join(f"own {n}\nMenu" for n in range(20_000))
    cases = [
        ((1, "Menu\nfirst\n\nTwo sites", "a"), ("first\n\nTwo sites", 4, 1)),
        (
            (2, "second\n  Menu\r\n\nTwo sites\nMenu", "b"),
            ("second\n\nTwo sites", 5, 2),
        ),
        ((3, "Menu", None), ("", 1, 1)),
        ((3, "same id\n\nmenu", "c"), ("same id\n\nmenu", 3, 0)),
        ((None, "no id\nMenu\n", "a"), ("no id\n", 3, 1)),
        ((4, None, "a"), (None, 0, 0)),
        ((5, "", "b"), ("", 0, 0)),
        ((6, long_text, "a"), (long_text.replace("\nMenu", ""), 40_000, 20_000)),
        *[((7, "One site\nMenu", "a"), ("One site", 2, 1))] * 50,
    ]
    docs = table(spark, SCHEMA, [(*row, "mine", 0, "old") for row, _ in cases])
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cleaned))
    assert Counter(map(tuple, cleaned.collect())) == Counter(
        (doc_id, text, source, "mine", 0, *counts)
        for (doc_id, _, source), (text, *counts) in cases
    )


def test_random_pages_match_set_based_reference(spark):
    rng = random.Random(1)

    def random_line() -> str:
        return rng.choice(["", " ", "\t"]) + rng.choice(
            ["", *[f"l{int(300 ** rng.random())}"] * 9]
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(1, 9))) for _ in range(500)
    ]
    rows = [
        (n, text, rng.choice([None, *"aaaaaabcdefghijklmn"]))
        for n, text in enumerate(texts)
    ]
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in text.split():
            sites_by_line[line].add(site)
    expected = [
        [line for line in text.split("\n") if len(sites_by_line[line.strip()]) < 6]
        for text in texts
    ]
    cleaned = remove_boilerplate(table(spark, SCHEMA, rows), min_sites=6).orderBy(
        "doc_id"
    )
    assert [row.text for row in cleaned.collect()] == list(map("\n".join, expected))


def test_duplicate_articles_keep_body_and_drop_footer(spark):
    rng = random.Random(2)
    article = "\n".join(random_text(rng, 20) for _ in range(15))
    edited = [article.replace(rng.choice(article.split()), "x", 1) for _ in range(40)]
    bodies = [article] * 60 + edited + [random_text(rng, 50) for _ in range(12)]
    rows = [
        (n, f"{body}\nAll rights reserved", f"site {n}")
        for n, body in enumerate(bodies)
    ]
    docs = table(spark, SCHEMA, [*rows, rows[0], (None, None, None)])
    cleaned = remove_boilerplate(docs, copies_count_once=True)
    assert Counter(row.text for row in cleaned.collect()) == Counter(
        [*bodies, article, None]
    )


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [*range(180, 221), 3, 40, 600, 5000]
    rows = [
        (line, f"site {line} {site}")
        for line in site_counts
        for site in [*range(line), 0, 0]
    ]
    result = find_boilerplate_lines(
        table(spark, "line long, site string", rows), 200, 7
    ).collect()
    assert sorted(row.line for row in result) == [*range(200, 221), 600, 5000]
    assert {row.line for row in result if not row.is_exact} == {600, 5000}
    assert all(row.n_sites == row.line for row in result if row.is_exact)


def test_no_documents(spark):
    assert remove_boilerplate(table(spark, SCHEMA, [])).isEmpty()
