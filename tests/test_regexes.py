"""Test the linear-time matcher against Python's ``re``. Adversarial patterns are synthetic."""

import random
import re
import signal
import time
from itertools import product

import pytest

from reelrank.functions import regexes
from reelrank.functions.regexes import TitleBatch

pytestmark = pytest.mark.filterwarnings("ignore::FutureWarning")

BASIC_TOKENS = [
    *"aabbcİıkßςé _\n()()|?*+.^$",
    *(
        "{0}",
        "{2}",
        "{1,2}",
        "{,2}",
        "{2,}",
        "(?:",
        "(?s:",
        "(?-i:",
        "[a-cé]",
        "[^a]",
        r"[^\W\d]",
    ),
    *(
        r"\b",
        r"\B",
        r"\w",
        r"\W",
        r"\d",
        r"\s",
        r"\S",
        r"\A",
        r"\Z",
        r"\|",
        "[h-k]",
        "[ıσ]",
    ),
]
ADVANCED_TOKENS = ["(?=", "(?!", "(?<=a)", "(?>", r"\1", "(?m:", "(?a:", "{1001}"]


def random_patterns(tokens: list[str], count: int) -> list[str]:
    """Generate ``count`` random patterns from ``tokens`` and return the distinct valid ones."""
    rng = random.Random(1)
    candidates = {
        "".join(rng.choices(tokens, k=rng.randrange(1, 8))) for _ in range(count)
    }
    return sorted(
        pattern for pattern in candidates if regexes.parse(pattern) is not None
    )


def random_titles(count: int) -> list[str]:
    """Generate short titles from characters whose case folding or class varies by regex dialect."""
    rng = random.Random(2)
    characters = "AabbciIİ\N{KELVIN SIGN}ẞΣÉ٣ _\n\N{NO-BREAK SPACE}|🎬"
    return [
        "".join(rng.choices(characters, k=rng.randrange(1, 7))) for _ in range(count)
    ]


def search(pattern: str, titles: list[str]) -> list[bool | None]:
    return regexes.search(pattern, TitleBatch(titles)).to_pylist()


def match_with_python_re(pattern: str, titles: list[str]) -> list[bool]:
    return [re.search(pattern, title, re.IGNORECASE) is not None for title in titles]


def test_parse_rejects_only_invalid_patterns():
    invalid = [
        "(",
        "a)",
        "[a",
        "*a",
        "a\\",
        "a{2,1}",
        "a{99999999999}",
        "(" * 9999,
        r"\p{L}",
        None,
    ]
    assert [regexes.parse(pattern) for pattern in invalid] == [None] * len(invalid)
    assert None not in [regexes.parse(pattern) for pattern in ("", "a|", "^(the )?x$")]


def test_re2_search_matches_python_re_on_regular_patterns():
    titles = random_titles(120)
    regular_patterns = [
        p for p in random_patterns(BASIC_TOKENS, 4000) if not re.search(r"[*+?}]\+", p)
    ]
    assert len(regular_patterns) > 1000
    for pattern in [
        *regular_patterns,
        "(?m)^a$",
        r"(?a)\bé?\w",
        "(?x) a b # c",
        "(?s)a.b",
    ]:
        actual = regexes.search_with_re2(regexes.parse(pattern), TitleBatch(titles))
        assert actual.to_pylist() == match_with_python_re(pattern, titles), pattern


def test_search_matches_python_re_on_advanced_patterns():
    titles = random_titles(30)
    for pattern in [
        *random_patterns(BASIC_TOKENS + ADVANCED_TOKENS * 3 + [")"] * 9, 4000),
        "a{0,1000000000}b",
    ]:
        assert search(pattern, titles) == match_with_python_re(pattern, titles), pattern


@pytest.mark.parametrize(
    "pattern",
    [".*night.*train", r"(\w+\s?)+\btrain\b", "(.*){20}train$", "(n|n|[^n])*train"],
)
def test_regular_patterns_are_fast_on_long_titles(pattern):
    long_title = "night " * 100_000
    start_time = time.process_time()
    assert search(pattern, [long_title, f"{long_title}train"]) == [False, True]
    assert time.process_time() - start_time < 5


def random_nested_pattern(rng: random.Random, depth: int = 3) -> str:
    """Generate a random pattern with balanced parentheses and a mix of group types."""
    atoms = [
        *"aabc. ^$|",
        ".*",
        "a+",
        "b?",
        "a*+",
        r"\b",
        r"\A",
        r"\w",
        r"\1",
        "\n",
        "a{0,1001}",
    ]
    groups = [
        "(",
        "(?:",
        "(?=",
        "(?=",
        "(?!",
        "(?!",
        "(?<=",
        "(?<!",
        "(?>",
        "(?m:",
        "(?(1)",
    ]

    def generate_subpattern() -> str:
        if not depth or rng.random() < 0.55:
            return rng.choice(atoms)
        return f"{rng.choice(groups)}{random_nested_pattern(rng, depth - 1)}){rng.choice(['', '', '?'])}"

    return "".join(generate_subpattern() for _ in range(rng.randrange(1, 4)))


def test_match_bounds_contain_python_re_result_and_resolve_most_titles():
    rng = random.Random(3)
    titles = random_titles(40)
    resolved_rates = []
    for _ in range(5000):
        pattern = rng.choice(
            ["", "", "^", "(?m)^", "(?s)", "(?a)"]
        ) + random_nested_pattern(rng)
        if (nodes := regexes.parse(pattern)) is not None:
            lower_bound, upper_bound = regexes.compute_match_bounds(
                nodes, TitleBatch(titles)
            )
            expected = match_with_python_re(pattern, titles)
            assert all(lower_bound <= expected) and all(
                upper_bound >= expected
            ), pattern
            resolved_rates.append((lower_bound == upper_bound).mean())
    assert len(resolved_rates) > 2000 and sum(resolved_rates) > 0.8 * len(
        resolved_rates
    )


@pytest.mark.parametrize(
    "pattern",
    [
        r"(?=.*train).*\bnight\b",
        "^(?=.*night)(?!.*ghost).*train$",
        "^(?!.*t $)",
        r"(.*)*\1\d|train",
        r"(?>\w+ )*+\d|(?<!x)\d|train",
    ],
)
def test_common_advanced_patterns_need_no_backtracking(monkeypatch, pattern):
    monkeypatch.delattr(regexes, "_backtrack")
    long_title = "night " * 100_000
    assert search(pattern, [long_title, f"{long_title}train"]) == [False, True]
    assert search(pattern, []) == []


def test_linear_time_backtracking_completes_on_long_titles():
    long_title = "night train " * 200_000
    assert search(r"\b(\w+) \1\b", [long_title, f"{long_title}train"]) == [False, True]


def test_backtracking_limit_is_deterministic():
    titles = ["a" * n + "!b" for n in range(10, 20)]
    original_handler = signal.getsignal(signal.SIGPROF)
    distinct_results = {tuple(search(r"(a|a)*\1b|!(?!a)", titles)) for _ in range(3)}
    (matches,) = distinct_results
    assert matches[0] is True and matches[-1] is None and False not in matches
    assert signal.getsignal(signal.SIGPROF) == original_handler
    assert search(r"(a|a)*\1b|!", titles) == [True] * len(titles)


def test_backtracking_matcher_errors_are_suppressed():
    pattern = r"(((\b)(?!.?$a*?){2}+){2}+(?>b*?a?)|)*+((b++){2}(?-i:(?:a++\2))++)?+\1?+"
    titles = ["".join(letters) for letters in product("abA \n", repeat=5)]
    assert set(search(pattern, titles)) <= {True, None}


def test_extract_required_literals():
    cases = {
        "^(the )?old.*lady|seas?": ["lady", "sea"],
        "x(a)|(b)yz": ["x", "yz"],
        r"ab{0,2}c[|(]\.de+": [".d"],
        "(alien|predator)": ["alien", "predator"],
        "(a|b)?c": ["c"],
        "(?x)a b": ["ab"],
        r"\x41bc": ["Abc"],
        "(?=.*night)(?!.*trains)": ["night"],
        "(long)+|.": [""],
        "[7-9]$|^(x|y)": ["7", "8", "9", "x", "y"],
        "[^7-9][a-z]": [""],
    }
    assert {
        pattern: regexes.extract_required_literals(regexes.parse(pattern))
        for pattern in cases
    } == cases
