"""Case-insensitive title matching with user-supplied regular expressions in Python syntax.

JVM regex matching is prone to catastrophic backtracking and cannot be interrupted, so these
expressions pass batches of titles to ``regexes``. This package must be importable on the executors;
see ``storage.ship_package``.
"""

from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions import regexes

# Checking more literals than this in the JVM is more expensive than a single RE2 search.
_MAX_PREFILTER_LITERALS = 8


def title_matches(title: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches anywhere in ``title``.

    The result is null if the title is null or the search is inconclusive.
    """
    _parse_and_validate(pattern)

    def search(titles: pa.Array) -> pa.Array:
        matches = regexes.search(
            pattern, regexes.TitleBatch(_decode_texts(titles.fill_null("")))
        )
        return pc.if_else(titles.is_valid(), matches, None)

    return F.arrow_udf(search, "boolean")(title)


def passes_prefilter(title: Column, pattern: str) -> Column:
    """Check whether ``title`` contains a literal required by ``pattern`` (no false negatives)."""
    literals = regexes.extract_required_literals(_parse_and_validate(pattern))
    if "" in literals or len(literals) > _MAX_PREFILTER_LITERALS:
        return title.isNotNull()
    return reduce(
        or_, (fold_case(title).contains(fold_case(F.lit(text))) for text in literals)
    )


def match_each_title(titles: Column, pattern: Column) -> Column:
    """Apply :func:`title_matches` to each title in an array. Each row's pattern must be valid."""

    def search(title_arrays: pa.Array, patterns: pa.Array) -> pa.Array:
        matches = []
        for titles, rows in groupby(
            zip(title_arrays, _decode_texts(patterns)), itemgetter(0)
        ):
            batch = regexes.TitleBatch(_decode_texts(titles.values))
            matches += [regexes.search(row_pattern, batch) for _, row_pattern in rows]
        offsets = pc.subtract(title_arrays.offsets, title_arrays.offsets[0])
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(matches))

    return F.arrow_udf(search, "array<boolean>")(titles, pattern)


def required_texts(pattern: Column) -> Column:
    """Return literals such that every match contains at least one, ignoring case.

    The result is null unless ``pattern`` is valid.
    """

    def extract_literals(patterns: pa.Array) -> pa.Array:
        trees = map(regexes.parse, _decode_texts(patterns))
        literals = [
            None if tree is None else regexes.extract_required_literals(tree)
            for tree in trees
        ]
        return pa.array(literals, pa.list_(pa.string()))

    return F.arrow_udf(extract_literals, "array<string>")(pattern)


def fold_case(text: Column) -> Column:
    """Case-fold ``text`` so that strings a pattern treats as equivalent compare equal."""
    combining_dot = F.lit("\N{COMBINING DOT ABOVE}")
    # Lowercasing a dotted capital I leaves a combining dot, but patterns treat it as a plain i.
    return F.upper(F.replace(F.lower(text), combining_dot, F.lit("")))


def _decode_texts(texts: pa.Array) -> list[str | None]:
    """Decode UTF-8, replacing invalid bytes with U+FFFD so a corrupt value cannot fail the job."""
    raw_values = texts.cast(pa.binary()).to_pylist()
    return [None if raw is None else raw.decode(errors="replace") for raw in raw_values]


def _parse_and_validate(pattern: str):
    if (nodes := regexes.parse(pattern)) is None:
        raise ValueError(f"{pattern!r} is no valid regular expression")
    return nodes
