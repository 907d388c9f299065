"""Check title search against a brute-force scan of all titles for each request."""

import random
import re

import pytest

from reelrank.operators import misspellings, titles
from reelrank.streaming.requests import stream_title_requests
from tests import awkward_tables
from tests.helpers import create_df, collect_sorted


def edit_distance(a: str, b: str, max_distance: int = 2) -> int:
    """Return the Levenshtein distance, or an upper bound if it exceeds ``max_distance``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or max_distance == 0:
        return max(len(a), len(b))
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return 1 + min(edit_distance(*pair, max_distance - 1) for pair in suffix_pairs)


def brute_force_nearest_title(pattern: str | None, corpus: list[tuple]) -> tuple:
    query = (pattern or "").lower().strip(" ")
    normalized = (
        (row, title, (title or "").lower().strip(" ")) for row, title in corpus
    )
    candidates = [
        (edit_distance(query, text), row, title)
        for row, title, text in normalized
        if query and text
    ]
    distance, row, title = min(candidates, default=(3, None, None))
    return (row, title, distance) if distance <= 2 else (None, None, None)


def search(spark, operator, patterns, corpus):
    requests = create_df(
        spark, "request_id bigint, pattern string", enumerate(patterns)
    )
    return operator(
        requests, create_df(spark, "row_order bigint, title string", corpus)
    )


def test_requests_resolve_to_their_first_match(spark, monkeypatch):
    monkeypatch.setattr(titles, "_TITLES_PER_SALT", 7)
    monkeypatch.setattr(titles, "_FIRST_RANGE", 20)
    rng = random.Random(6)
    words = [
        "The",
        "Night",
        "TRAIN",
        "été",
        "II",
        "of",
        "a+b",
        "Шляпа",
        "Extraordinarily",
        "\n",
    ]
    names = [" ".join(rng.choices(words, k=rng.randrange(5))) for _ in range(300)]
    corpus = list(zip(rng.sample(range(999), 301), [*names, None]))
    patterns = [name[rng.randrange(4) :].swapcase() for name in names[:60]]
    patterns += [
        "",
        ".",
        "^$",
        "^(the )?night$",
        "zz|ÉTÉ of",
        "ii.*ii.*ii",
        r"a\+b [o-p]f",
        r"\bof\b",
    ]
    patterns += [
        "extraordinarily extraordinarily night",
        "trains?$",
        "q",
        "(",
        None,
        "*",
        "ii",
        "ii",
    ]
    patterns += [
        "(шляпа|été) (of|ii)$",
        "(?i)night train",
        r"^(\w+ ){3}the$",
        "(zz|qq)+",
    ]

    def brute_force_resolve(pattern):
        try:
            compiled = re.compile(pattern, re.IGNORECASE)
        except (re.error, TypeError):
            return ("invalid_pattern", None, None)
        hits = [
            (row, title)
            for row, title in corpus
            if title is not None and compiled.search(title)
        ]
        return ("ok", *min(hits)) if hits else ("not_found", None, None)

    resolved = search(spark, titles.resolve_requests, patterns, corpus)
    expected = [
        (n, *brute_force_resolve(pattern)) for n, pattern in enumerate(patterns)
    ]
    assert (
        collect_sorted(resolved.select("request_id", "status", "seed", "title"))
        == expected
    )


def test_find_unreachable_titles(spark):
    names = [
        "Aliens",
        "Alien",
        "Heat",
        "Heat",
        "(500) Days",
        "*batteries",
        None,
        "Up+",
        "Cup",
    ]
    corpus = create_df(spark, "row_order bigint, title string", enumerate(names))
    assert collect_sorted(titles.find_unreachable_titles(corpus)) == [
        (1, "Alien", "other_title", 0, "Aliens"),
        (3, "Heat", "same_title", 2, "Heat"),
        (4, "(500) Days", "not_found", None, None),
        (5, "*batteries", "invalid_pattern", None, None),
        (6, None, "no_title", None, None),
    ]


@pytest.mark.parametrize("titles_per_key", [0, 300])
def test_every_title_within_two_edits_is_found(spark, monkeypatch, titles_per_key):
    monkeypatch.setattr(misspellings, "_TITLES_PER_KEY", titles_per_key)
    rng = random.Random(7)
    letters = "abÉ🎬 "

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *letters]) + text[pos + rng.randrange(2) :]
            )
        return text

    names = ["".join(rng.choices(letters, k=rng.randrange(26))) for _ in range(120)]
    corpus = list(enumerate([*names, None, names[3].upper()]))
    patterns = [add_typos(rng.choice(names)) for _ in range(700)] + [
        None,
        "",
        "  ",
        "x",
        "xy",
    ]
    actual = search(spark, misspellings.nearest_titles, patterns, corpus)
    expected = [
        (n, *brute_force_nearest_title(pattern, corpus))
        for n, pattern in enumerate(patterns)
    ]
    assert (
        collect_sorted(actual.select("request_id", "row_order", "title", "distance"))
        == expected
    )


# The pathological regexes and oversized titles are synthetic test data.
LONG_TITLES = {1: "night " * 1020, 2: "a" * 100_000}
EXPECTED_RESPONSES = {
    ".*night.*train": ("ok", 5),
    r"(?=.*train).*\bnight\b": ("ok", 5),
    r"\p{L}ight train": ("invalid_pattern", None),
    r"(.*){20}\d{9}": ("not_found", None),
    "(a|a)" * 40 + r"\d": ("not_found", None),
    r"(.*)*\1\d{9}": ("not_found", None),
    r"^(\w|\s)*\d$": ("ok", 6),
    r"^(\w|\s)*!$": ("not_found", None),
    r"\b{2000000000}": ("invalid_pattern", None),
    "^train.*2": ("ok", 6),
}


def write_title_tables(folder, extra_titles: dict[int, str]) -> str:
    names = {
        5: "The night train to the end of the known world",
        6: "Train 2",
    } | extra_titles
    films = [
        {"row_order": n, "id": str(n), "title": names[n], "vote_average": 5}
        for n in names
    ]
    tables = {
        "movies_metadata": films,
        "links_small": [{"movie_id": n, "tmdb_id": n} for n in names],
        "title_requests": [
            {"request_id": n, "pattern": pattern}
            for n, pattern in enumerate(EXPECTED_RESPONSES)
        ],
    }
    return awkward_tables.write(folder, tables)


@pytest.mark.parametrize(
    ("job", "more_titles"),
    [
        (stream_title_requests, LONG_TITLES),
    ],
)
def test_handles_long_titles_and_pathological_patterns(
    spark, tmp_path, job, more_titles
):
    responses = job(spark, write_title_tables(tmp_path, more_titles))
    actual = collect_sorted(responses.select("request_id", "status", "seed").distinct())
    assert [row[1:] for row in actual] == list(EXPECTED_RESPONSES.values())


@pytest.mark.parametrize(("ending", "is_certain"), [("", True), (" z 1", False)])
def test_result_is_flagged_uncertain_after_inconclusive_match(
    spark, ending, is_certain
):
    corpus = [(1, "x"), (2, "a" * 6000 + ending), (3, "aay")]
    patterns = [r"(a|a)*(?!b)x", r"(a|a)*\1[m-z]", r"(a|a)*\1\d", "." * 5000, "("]
    resolved = search(spark, titles.resolve_requests, patterns, corpus)
    actual = [
        row[1:]
        for row in collect_sorted(resolved.select("request_id", "seed", "is_certain"))
    ]
    assert actual == [
        (1, True),
        (3, is_certain),
        (None, is_certain),
        (2, True),
        (None, True),
    ]


def test_deeply_nested_patterns_do_not_fail_job(spark):
    nested = [
        "(" * depth + "b" + end * depth
        for end in (")", "|zz)")
        for depth in range(200, 520)
    ]
    resolved = search(spark, titles.resolve_requests, nested, [(1, "a"), (2, "ab")])
    certain = resolved.filter("is_certain").select("status", "seed").distinct()
    assert collect_sorted(certain) == [("invalid_pattern", None), ("ok", 2)]


def test_invalid_unicode_does_not_fail_job(spark):
    def create_df_from_bytes(key_col: str, text_col: str, texts: list[bytes]):
        hex_df = create_df(
            spark, "key bigint, digits string", enumerate(text.hex() for text in texts)
        )
        return hex_df.selectExpr(
            f"key AS {key_col}", f"string(unhex(digits)) AS {text_col}"
        )

    # The lone surrogates and invalid UTF-8 bytes are synthetic test data.
    patterns = [rb"\ud83c\udfac", rb"[\ud800-\ud803]|train", b"\xff", b"night", b"^caf"]
    requests = create_df_from_bytes("request_id", "pattern", patterns)
    corpus = create_df_from_bytes(
        "row_order", "title", [b"Caf\xe9 at night", b"Train??"]
    )
    resolved = titles.resolve_requests(requests, corpus).select("request_id", "seed")
    assert [seed for _, seed in collect_sorted(resolved)] == [None, 1, 0, 0, 0]
    assert [
        titles.resolve_title(corpus, pattern) for pattern in (r"\ud83c|train", "night")
    ] == [1, 0]


def test_single_pattern_prefilter_has_no_false_negatives(spark):
    names = [
        "İstanbul",
        "ISTANBUL",
        "STRAẞE",
        "ΟΔΟΣ Α",
        "οδοσα",
        "\N{KELVIN SIGN}ing",
        "",
        None,
    ]
    corpus = create_df(spark, "row_order bigint, title string", enumerate(names))
    for pattern in [
        "istanbul",
        "straße|οδος",
        "^k(ing|ong)$",
        "x|",
        "[a-j]",
        "(?=.*bul)ı",
    ]:
        hits = [
            (n, title)
            for n, title in enumerate(names[:-1])
            if re.search(pattern, title, re.I)
        ]
        assert (
            collect_sorted(titles.filter_matching_titles(corpus, pattern)) == hits
        ), pattern
