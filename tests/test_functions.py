"""Test column expressions against known cases and plain Python. Malformed inputs are synthetic."""

import ast
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.functions import parsing, patterns, records, scoring, text
from reelrank.sources.storage import ship_package
from tests.helpers import create_df
from tests.test_regexes import (
    ADVANCED_TOKENS,
    BASIC_TOKENS,
    match_with_python_re,
    random_patterns,
    random_titles,
)

NAN, INF = float("nan"), float("inf")


@pytest.fixture(autouse=True)
def importable_in_tasks(spark):
    ship_package(spark)


def apply(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, f"n bigint, value {data_type}", enumerate(values))
    return [
        row[1] for row in sorted(df.select("n", column_fn(F.col("value"))).collect())
    ]


def assert_cases(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_safe_int(spark):
    valid = {
        "12": 12,
        " -12 ": -12,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        "12.0",
        "1997-08-20",
        "",
        None,
        str(2**63),
        "12\n",
        "\t12",
        "١٢",
        "1 2",
        "+",
    ]
    assert_cases(spark, parsing.safe_int, valid | dict.fromkeys(invalid))


def test_safe_number(spark):
    valid = {"1.5E2": 150.0, " 2e-06 ": 2e-6, "-.5": -0.5, "7.": 7.0}
    invalid = ["1,5", "NaN", "Infinity", "1e999", "7d", "0x10", ".", "", None]
    assert_cases(spark, parsing.safe_number, valid | dict.fromkeys(invalid))


def test_truncation(spark):
    cases = {
        7.9: 7,
        -7.9: -7,
        NAN: None,
        INF: None,
        2.0**63: None,
        -(2.0**63): -(2**63),
        None: None,
    }
    assert_cases(spark, parsing.truncate_int, cases, "double")
    string_cases = {
        "12.0": 12,
        "-0.9": 0,
        ".5": 0,
        "1e3": 1000,
        "9007199254740993.5": 9007199254740993,
    }
    assert_cases(
        spark,
        parsing.truncated_number,
        string_cases | dict.fromkeys(["x", "1e30", "9" * 22, None]),
    )


def test_release_year(spark):
    valid = {"1995-10-30": 1995, " 1995-10 ": 1995, "0001": 1, "2024-02-29": 2024}
    invalid = [
        "1995-13-01",
        "2023-02-29",
        "1",
        "0000",
        "1995-1-5",
        "1995-10-30 x",
        "10/30/1995",
        None,
    ]
    assert_cases(spark, parsing.release_year, valid | dict.fromkeys(invalid))


def test_weighted_rating(spark):
    rows = [
        (1000, 8.5, 1000),
        (0, 8.5, 10),
        (5, 8.5, 0),
        (0, 8.5, 0),
        (2**62, 8.5, 2**62),
    ]
    score = scoring.weighted_rating(F.col("v"), F.col("r"), F.col("m"), F.lit(7.08))
    scores = [
        row[0]
        for row in create_df(spark, "v bigint, r double, m bigint", rows)
        .select(score)
        .collect()
    ]
    assert scores == pytest.approx([7.79, 7.08, 8.5, None, 7.79])


def test_comparable_removes_only_floating_point_noise(spark):
    cases = {
        417.99999999999994: 418.0,
        0.1 + 0.2: 0.3,
        1.4e-9: 1e-9,
        1e300: 1e300,
        None: None,
    }
    assert_cases(spark, scoring.comparable, cases, "double")


def test_record_names(spark):
    cases = {
        """[{'id': 1, 'name': "Kid's"}]""": ["Kid's"],
        " [{'id': None, 'name': 'None, True]',},] ": ["None, True]"],
        r"[{'name': 'a\xa0\'\\\n\101\u00e9\U0001F3AC\d\ufeff'}]": [
            "a\xa0'\\\nAé🎬\\d\ufeff"
        ],
        r"[{'name': '\ud800'}]": ["\ufffd"],
        "[{'name': 5}, {}, {'name': None}, {'name': ''}, {\"name\": 'b'}]": ["", "b"],
        "[{'name': 'a'}, {'x': [{}, {'name': 'b'}], 'name': 'c'}, {'name': 'd'}]": [
            "a",
            "c",
            "d",
        ],
        "[{'name': 'first', 'name': 'last'}]": ["last"],
        "[{'of': {'name': 'inner', 'x': [1, (2,)]}, 'name': 'outer'}]": ["outer"],
        """[{'note': "'name': 'fake'"}]""": [],
        "[{'name': 'deep', 'x': "
        + "[{1: " * 200
        + "'])'"
        + "}]" * 200
        + "}]": ["deep"],
        r"[{'name': '\N{latin small letter e with acute}!'}]": ["é!"],
    }
    assert_cases(spark, records.record_names, cases)


def test_malformed_record_lists(spark):
    malformed = [
        "",
        "7",
        "[{",
        "{'name': 'A'}",
        "[1]",
        "[{'a' 1}]",
        "[{}{}]",
        "[,]",
        "[{1: 2}]",
    ]
    malformed += [
        "[{'name': print(1)}]",
        r"[{'name': '\xZZ'}]",
        "[{}] x",
        "[{'a': null}]",
    ]
    values = [
        "[1}",
        "[1:2]",
        "(1]",
        "{1: 2, 3}",
        "[[1]",
        "[1]]",
        "[1][2]",
        "[,]",
        "['a]",
    ]
    malformed += [f"[{{'name': 'A', 'x': {value}}}]" for value in values] + [
        "[[{}]]",
        "][{}]",
    ]
    statuses = dict.fromkeys(malformed, "unreadable") | {
        None: "missing",
        "[]": "ok",
        "[{}]": "ok",
    }
    assert_cases(spark, records.record_list_status, statuses)
    assert_cases(spark, records.record_names, {literal: [] for literal in statuses})


def test_parses_very_long_record_list(spark):
    literal = repr([{"id": n, "name": 'it\'s "x"' * 20} for n in range(20_000)])
    assert apply(
        spark, lambda c: F.size(records.record_names(c)), [literal, literal[:-1]]
    ) == [20_000, 0]


@pytest.mark.parametrize(
    "nested",
    [
        lambda n: "[{1: " * (n // 4) + "0" + "}]" * (n // 4),
        lambda n: f"({'[], ' * (n // 2)})",
    ],
    ids=["deep", "wide"],
)
def test_parse_time_scales_linearly_with_bracket_count(spark, nested):
    def time_parsing(n_brackets: int, n_rows: int) -> float:
        literals = [f"[{{'x': {nested(n_brackets)}, 'name': 'A'}}]"] * n_rows
        start_time = time.perf_counter()
        assert apply(spark, records.record_names, literals) == [["A"]] * n_rows
        return time.perf_counter() - start_time

    short_rows_seconds = time_parsing(1000, 100)
    long_row_seconds = time_parsing(100_000, 1)
    assert long_row_seconds < 4 * short_rows_seconds


def test_nested_value_validation_matches_literal_eval(spark):
    rng = random.Random(5)

    def generate_value(depth: int):
        children = [
            generate_value(depth - 1) for _ in range(rng.randrange(3) if depth else 0)
        ]
        return rng.choice(
            [
                7,
                "]'(",
                None,
                children,
                children,
                tuple(children),
                dict(enumerate(children)),
            ]
        )

    def mutate(literal: str) -> str:
        pos = rng.choice(
            [match.start() for match in re.finditer(r"[][(){},:]|$", literal)]
        )
        return (
            literal[:pos]
            + rng.choice([*"[](){}", literal[pos:][:1]])
            + literal[pos + 1 :]
        )

    def is_valid(literal: str) -> bool:
        try:
            return bool(ast.literal_eval(literal))
        except (SyntaxError, ValueError):
            return False

    literals = [
        f"[{{'x': {mutate(repr(generate_value(4)))}, 'name': 'A'}}]"
        for _ in range(1500)
    ]
    expected = [["A"] * is_valid(literal) for literal in literals]
    assert (
        200 < expected.count([]) < 1400
        and apply(spark, records.record_names, literals) == expected
    )


LONGS = st.integers(-(2**63), 2**63 - 1)
SCALARS = st.none() | st.booleans() | LONGS | st.floats(0, 1e20) | st.text()
KEYS = st.sampled_from(["id", "name"]) | st.text()
RECORD_LISTS = st.lists(st.dictionaries(KEYS, SCALARS, max_size=3), max_size=3)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(RECORD_LISTS, min_size=20, max_size=20))
def test_parse_record_list_matches_literal_eval(spark, record_lists):
    fields = {"id": int, "name": str}
    literals = [repr(record_list) for record_list in record_lists]

    def extract_fields(record: dict) -> tuple:
        return tuple(
            record[k] if type(record.get(k)) is fields[k] else None for k in fields
        )

    expected = [
        [extract_fields(record) for record in ast.literal_eval(literal)]
        for literal in literals
    ]
    assert (
        apply(spark, lambda c: records.parse_record_list(c, fields), literals)
        == expected
    )


def test_description(spark):
    rows = [("Blue", "bird"), ("Blue", None), (None, "bird"), ("", "bird")]
    description = text.description(F.col("overview"), F.col("tagline"))
    result = create_df(spark, "overview string, tagline string", rows).select(
        description
    )
    assert [row[0] for row in result.collect()] == ["Bluebird", "Blue", "", "bird"]


def test_tokenize(spark):
    cases = {
        "Café l'été a_b 42 x ÜBER don't": ["café", "été", "a_b", "42", "über", "don"],
        "cafe\u0301s m² Straße": ["cafe", "m²", "straße"],
        "": [],
        None: None,
    }
    assert_cases(spark, text.tokenize, cases)


def test_ngrams_span_removed_stop_words(spark):
    def extract_terms(column):
        return text.word_ngrams(
            text.remove_stop_words(text.tokenize(column), ["and", "the"])
        )

    cases = {
        "Fox and the fox, dog": ["fox", "fox", "dog", "fox fox", "fox dog"],
        "the fox": ["fox"],
    }
    assert_cases(spark, extract_terms, cases | {"the": []})
    trigram_cases = {"aa bb cc": ["aa bb", "bb cc", "aa bb cc"], "aa": []}
    assert_cases(
        spark,
        lambda column: text.word_ngrams(text.tokenize(column), 2, 3),
        trigram_cases,
    )


def test_only_inflections_of_same_word_share_stem(spark):
    inflections = [
        "hide hides hiding",
        "story stories",
        "run runs running",
        "love loves loved loving",
    ]
    inflections += [
        "marry marries married",
        "kiss kisses",
        "king kings",
        "bus",
        "need needs",
        "шляпа",
    ]
    stems = apply(
        spark, lambda c: F.array_distinct(text.stem(text.tokenize(c))), inflections
    )
    assert all(len(word_stems) == 1 for word_stems in stems), stems
    assert len({word_stems[0] for word_stems in stems}) == len(inflections)


def test_only_valid_patterns_have_required_literals(spark):
    invalid = dict.fromkeys(["(", "a)", "[a", "*a", "a\\", "a{2,1}", None])
    assert_cases(
        spark,
        patterns.required_texts,
        invalid | {"": [""], "a|": [""], "^(the )?x$": ["x"]},
    )


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_required_literal_prefilter_has_no_false_negatives(spark):
    titles = random_titles(60)
    matches = [
        (pattern, title)
        for pattern in random_patterns(BASIC_TOKENS + ADVANCED_TOKENS, 4000)
        for title, is_match in zip(titles, match_with_python_re(pattern, titles))
        if is_match
    ]
    title = patterns.fold_case(F.col("title"))
    contains_literal = F.exists(
        "texts", lambda literal: title.contains(patterns.fold_case(literal))
    )
    matches_df = create_df(spark, "pattern string, title string", matches)
    literals_df = matches_df.withColumn(
        "texts", patterns.required_texts(F.col("pattern"))
    )
    assert len(matches) > 5000
    assert literals_df.filter(~contains_literal.eqNullSafe(True)).collect() == []


def test_title_matching_ignores_case_but_not_accents(spark):
    titles = ["AMÉLIE", "Amelie", "x\namélie", "a\rélie", None]
    for pattern in ("amélie", "^a.élie"):
        expected = [title and bool(re.search(pattern, title, re.I)) for title in titles]
        matches = apply(
            spark, lambda c, p=pattern: patterns.title_matches(c, p), titles
        )
        assert matches == expected
