"""Text preprocessing for film descriptions: tokenization, stop words, stemming and n-grams."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.binding import evaluate_once

# A token is a run of two or more letters, numbers or underscores in any script.
_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# English stemming rules based on step 1 of the Porter stemmer (1980). They are applied in order to
# space-separated tokens: plurals, then -ed and -ing, then the resulting spelling changes.
_TOKEN_END = r"(?= |\z)"
_STEMMING_RULES = (
    (rf"(?<=[^ ]{{2}}[^ siu])s{_TOKEN_END}", ""),
    (
        rf"(?<![^ ])(?=[^ ]{{5}})([^ aeiouy]*+[aeiouy][^ ]*?)(?:(?<!e)ed|ing){_TOKEN_END}",
        "$1",
    ),
    (rf"(?<=[^ ]{{2}})([bdgmnprt])\1{_TOKEN_END}", "$1"),
    (rf"(?<=[^ ][^ aeiou])y{_TOKEN_END}", "i"),
    (rf"(?<=[^ ]{{2}}[^ e])e{_TOKEN_END}", ""),
)


def description(overview: Column, tagline: Column) -> Column:
    """Concatenate the overview and any tagline with no separator; empty if the overview is null."""
    return F.coalesce(F.concat(overview, F.coalesce(tagline, F.lit(""))), F.lit(""))


def tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase tokens, preserving order and accents."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove ``stop_words`` from ``tokens``, preserving order and duplicates."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def stem(tokens: Column) -> Column:
    """Strip English inflections so that "hides", "hiding" and "hide" share the same stem."""
    text = F.array_join(tokens, " ")
    for pattern, replacement in _STEMMING_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_extract_all(text, F.lit("[^ ]+"), 0)


def word_ngrams(tokens: Column, min_n: int = 1, max_n: int = 2) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` tokens as space-separated strings."""

    def build_ngrams(words: Column, n: int) -> Column:
        if n == 1:
            return words
        starts = F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(0)))
        return F.transform(
            starts, lambda _, i: F.concat_ws(" ", *(words[i + j] for j in range(n)))
        )

    def build_all_ngrams(words: Column) -> Column:
        return F.concat(*(build_ngrams(words, n) for n in range(min_n, max_n + 1)))

    return evaluate_once(tokens, build_all_ngrams)
