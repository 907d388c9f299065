"""Search batches of titles with user-supplied regular expressions at a bounded cost.

Patterns use Python syntax and are case-insensitive. Strictly regular patterns are translated for
Arrow's RE2 engine, which runs in linear time. Patterns with lookarounds, backreferences, atomic
groups or very large repeat counts are approximated by a lower-bound and an upper-bound regular
pattern. Only titles on which the bounds disagree fall back to Python's backtracking engine, with a
step budget based on title length. There is no wall-clock timeout, so results are deterministic
across machines and retries.
"""

import _thread
import re
import signal
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby, repeat
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of steps between signal checks in Python's regex engine.
_STEPS_PER_POLL = 1 << 12
# Step budget: a base amount per title plus an amount per character. Each step can consume memory.
STEPS_PER_TITLE = 1 << 21
STEPS_PER_CHARACTER = 1 << 4
# Maximum repeat count supported by RE2.
_MAX_COUNT = 1000
# Larger character ranges are not selective enough to be worth expanding into literals.
_MAX_SPELLED_RANGE = 10

# Python anchor names mapped to their RE2 equivalents for plain and framed titles.
_TEXT_ENDS = {
    "AT_BEGINNING": r"\A",
    "AT_BEGINNING_STRING": r"\A",
    "AT_END_STRING": r"\z",
}
_PLAIN_ANCHORS = {
    "AT_BEGINNING_LINE": "(?m:^)",
    "AT_END_LINE": "(?m:$)",
    "AT_BOUNDARY": r"\b",
}
_FRAMED_ANCHORS = {
    "AT_END": "(?m:$)",
    "AT_UNI_BOUNDARY": r"\b",
    "AT_UNI_NON_BOUNDARY": r"\B",
}
_CATEGORIES = {
    "CATEGORY_DIGIT": r"\d",
    "CATEGORY_NOT_DIGIT": r"\D",
    "CATEGORY_SPACE": r"\s",
    "CATEGORY_NOT_SPACE": r"\S",
    "CATEGORY_WORD": r"\w",
    "CATEGORY_NOT_WORD": r"\W",
}


class UnsupportedPatternError(Exception):
    """Raised when a pattern uses a feature that RE2 does not support."""


class TitleBatch(tuple[str, ...]):
    """A batch of titles that caches its RE2 input arrays for reuse across patterns."""

    @cached_property
    def alphabet(self) -> str:
        """The distinct characters in the titles, sorted."""
        return "".join(sorted(set("".join(self))))

    @cached_property
    def plain(self) -> pa.Array:
        """The unmodified titles as an Arrow array."""
        return pa.array(self, pa.string())

    @cached_property
    def framed(self) -> pa.Array:
        """The titles with each character wrapped in two markers that RE2's anchors can detect.

        RE2 has only ASCII word boundaries and no end anchor that matches before a trailing newline.
        Word characters therefore get letters as markers, and only a trailing newline is preceded by
        another newline.
        """
        frames = {
            ord(c): f"w{c}w" if re.match(r"\w", c) else f"-{c}-" for c in self.alphabet
        }

        def add_markers(title: str) -> str:
            return title.removesuffix("\n").translate(
                frames
            ) + "\n\n-" * title.endswith("\n")

        return pa.array(map(add_markers, self), pa.string())


def parse(pattern: str | None) -> _parser.SubPattern | None:
    """Return Python's syntax tree for ``pattern``, or None if the pattern is null or invalid."""
    try:
        return _compile_pattern(pattern)[1]
    except (re.error, TypeError, ValueError, OverflowError, RecursionError):
        return None


def extract_required_literals(nodes: _parser.SubPattern) -> list[str]:
    """Return literals such that every match contains at least one, preferring longer literals.

    ``^(the )?old.*lady|seas?`` gives ``lady`` and ``sea``. A pattern with no required literal
    gives "".
    """
    candidates = [[""]]
    for is_literal, run in groupby(nodes, lambda node: node[0] is _parser.LITERAL):
        if is_literal:
            candidates.append(["".join(chr(code) for _, code in run)])
    # Skipping nodes that are nested too deeply only makes the prefilter less selective.
    with suppress(RecursionError):
        candidates += [_extract_node_literals(kind, value) for kind, value in nodes]
    best = max(
        candidates, key=lambda literals: (min(map(len, literals)), -len(literals))
    )
    # An escape can produce a lone surrogate, which cannot occur in a title or a string column.
    return [literal.encode(errors="replace").decode() for literal in best]


def search(pattern: str, batch: TitleBatch) -> pa.Array:
    """Return whether a valid pattern matches each title; null where the step budget is exceeded."""
    try:
        compiled, nodes = _compile_pattern(pattern)
    except RecursionError:
        # A pattern near Python's recursion limit may have compiled only on a shallower call stack.
        return pa.nulls(len(batch), pa.bool_())
    with suppress(UnsupportedPatternError):
        return search_with_re2(nodes, batch)
    definite_matches, possible_matches = compute_match_bounds(nodes, batch)
    matches = definite_matches.tolist()
    for index in np.flatnonzero(possible_matches & ~definite_matches):
        matches[index] = _backtrack(compiled, batch[index])
    return pa.array(matches, pa.bool_())


def search_with_re2(nodes: _parser.SubPattern, batch: TitleBatch) -> pa.Array:
    """Search using only RE2. Raise :class:`UnsupportedPatternError` for unsupported patterns."""
    for is_framed in (False, True):
        with suppress(UnsupportedPatternError, RecursionError, pa.ArrowInvalid):
            re2_pattern = _Re2Translator(batch.alphabet, is_framed).pattern(
                nodes, nodes.state.flags
            )
            return pc.match_substring_regex(
                batch.framed if is_framed else batch.plain, re2_pattern
            )
    raise UnsupportedPatternError


def compute_match_bounds(
    nodes: _parser.SubPattern, batch: TitleBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of definite and possible matches for any pattern, using only RE2.

    Lookarounds that extend past either end of the pattern are inlined, and leading lookaheads are
    evaluated separately. The two masks are therefore identical for patterns such as
    ``(?<=the )night(?= train)`` and ``^(?=.*train)(?!.*ghost).*night``.
    """
    flags = nodes.state.flags
    start_anchors = {
        "AT_BEGINNING_STRING",
        *(() if flags & re.MULTILINE else ["AT_BEGINNING"]),
    }
    translators = [
        cls(batch.alphabet, is_framed=True)
        for cls in (_LowerBoundTranslator, _UpperBoundTranslator)
    ]

    def compute_bound(
        subpattern: Iterable, is_upper: bool, at_start: bool = False
    ) -> np.ndarray:
        lower, upper = (
            translator.pattern(subpattern, flags, at_start)
            for translator in translators
        )
        match list(subpattern):
            case _ if lower == upper:
                pass
            case [(_parser.BRANCH, (_, branches))]:
                return np.any(
                    [compute_bound(branch, is_upper, at_start) for branch in branches],
                    axis=0,
                )
            case [(_parser.SUBPATTERN, (_, 0, 0, first)), *rest]:
                return compute_bound([*first, *rest], is_upper, at_start)
            case [*rest, (_parser.POSSESSIVE_REPEAT, (0 | 1, _, _) as last)]:
                return compute_bound(
                    [*rest, (_parser.MAX_REPEAT, last)], is_upper, at_start
                )
            case [(_parser.AT, anchor), *rest] if anchor.name in start_anchors:
                return compute_bound(rest, is_upper, True)
            case [*rest, (_parser.ASSERT, (1, last)) | (_parser.ATOMIC_GROUP, last)]:
                return compute_bound([*rest, *last], is_upper, at_start)
            case [(_parser.ASSERT, (-1, lookbehind)), *rest] if not at_start:
                return compute_bound([*lookbehind, *rest], is_upper)
            case [(_parser.ASSERT, (1, lookahead)), *rest]:
                at_start = at_start or not is_upper
                return compute_bound(lookahead, is_upper, at_start) & compute_bound(
                    rest, is_upper, at_start
                )
            case [(_parser.ASSERT_NOT, (1, lookahead)), *rest] if (
                at_start or not is_upper
            ):
                return ~compute_bound(lookahead, not is_upper, True) & compute_bound(
                    rest, is_upper, True
                )
        return np.array(
            pc.match_substring_regex(batch.framed, upper if is_upper else lower), bool
        )

    with suppress(RecursionError, pa.ArrowInvalid):
        return compute_bound(nodes, is_upper=False), compute_bound(nodes, is_upper=True)
    return np.zeros(len(batch), bool), np.ones(len(batch), bool)


@lru_cache(maxsize=256)
def _compile_pattern(pattern: str) -> tuple[re.Pattern, _parser.SubPattern]:
    return re.compile(pattern, re.IGNORECASE), _parser.parse(pattern, re.IGNORECASE)


def _extract_node_literals(kind, value) -> list[str]:
    match kind.name, value:
        case "BRANCH", (_, branches):
            return [
                literal
                for branch in branches
                for literal in extract_required_literals(branch)
            ]
        case "IN", members if all(member is _parser.LITERAL for member, _ in members):
            return [chr(code) for _, code in members]
        case "IN", [(_parser.RANGE, (low, high))] if high - low < _MAX_SPELLED_RANGE:
            return [chr(code) for code in range(low, high + 1)]
        case "SUBPATTERN" | "ASSERT", (*_, inner):
            return extract_required_literals(inner)
        case "MAX_REPEAT" | "MIN_REPEAT", (min_count, _, inner) if min_count:
            return extract_required_literals(inner)
    return [""]


@dataclass(frozen=True)
class _Re2Translator:
    """Translates a syntax tree to RE2 for titles containing only characters from ``alphabet``."""

    alphabet: str
    is_framed: bool

    def pattern(self, nodes: Iterable, flags: int, at_start: bool = False) -> str:
        alignment_prefix = r"\A(?s:...)*?" if self.is_framed else ""
        return (r"\A" if at_start else alignment_prefix) + self.sequence(nodes, flags)

    def sequence(self, nodes: Iterable, flags: int) -> str:
        return "".join(self.node(kind, value, flags) for kind, value in nodes)

    def node(self, kind, value, flags: int) -> str:
        match kind.name, value:
            case "LITERAL" | "NOT_LITERAL" | "ANY" | "IN", _:
                return self.character(_char_node_to_regex(kind, value), flags)
            case "BRANCH", (_, branches):
                return f"(?:{'|'.join(self.sequence(branch, flags) for branch in branches)})"
            case "SUBPATTERN", (_, added_flags, removed_flags, inner):
                removed_flags |= re.ASCII.value if added_flags & re.UNICODE else 0
                return self.sequence(inner, (flags | added_flags) & ~removed_flags)
            case "MAX_REPEAT" | "MIN_REPEAT", (min_count, max_count, inner):
                is_unbounded = max_count is _parser.MAXREPEAT
                if (min_count if is_unbounded else max_count) <= _MAX_COUNT:
                    return f"(?:{self.sequence(inner, flags)}){{{min_count},{'' if is_unbounded else max_count}}}"
            case "AT", anchor:
                anchor = (
                    _parser.AT_MULTILINE.get(anchor, anchor)
                    if flags & re.MULTILINE
                    else anchor
                )
                anchor = (
                    anchor
                    if flags & re.ASCII
                    else _parser.AT_UNICODE.get(anchor, anchor)
                )
                anchors = _TEXT_ENDS | (
                    _FRAMED_ANCHORS if self.is_framed else _PLAIN_ANCHORS
                )
                if anchor.name in anchors:
                    return anchors[anchor.name]
        return self.irregular(kind, value, flags)

    def irregular(self, kind, value, flags: int) -> str:
        raise UnsupportedPatternError

    def character(self, source: str, flags: int) -> str:
        """Build an RE2 character class using ``re`` to preserve its case and class semantics."""
        runs = re.findall(
            f"{source}+", self.alphabet, flags & (re.I | re.DOTALL | re.ASCII)
        )
        ranges = "".join(
            rf"\x{{{ord(run[0]):x}}}-\x{{{ord(run[-1]):x}}}" for run in runs
        )
        char_class = f"[{ranges}]" if ranges else r"[^\s\S]"
        return f"(?s:.{char_class}.)" if self.is_framed else char_class


class _LowerBoundTranslator(_Re2Translator):
    """Under-approximates a pattern, keeping only matches that need no unsupported construct."""

    def irregular(self, kind, value, flags: int) -> str:
        match kind.name, value:
            case "MAX_REPEAT" | "MIN_REPEAT", (min_count, _, inner) if (
                min_count <= _MAX_COUNT
            ):
                return self.node(kind, (min_count, min_count, inner), flags)
        return r"[^\s\S]"


class _UpperBoundTranslator(_Re2Translator):
    """Over-approximates a pattern on framed titles: keeps all matches, may add false positives."""

    def irregular(self, kind, value, flags: int) -> str:
        match kind.name, value:
            case "AT" | "ASSERT" | "ASSERT_NOT", _:
                return ""
            case "ATOMIC_GROUP", inner:
                return self.sequence(inner, flags)
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
                min_count,
                _,
                inner,
            ):
                return f"(?:{self.sequence(inner, flags)}){'+' if min_count else '*'}"
        return "(?s:...)*"


def _char_node_to_regex(kind, value) -> str:
    """Convert a single-character node back to Python regex syntax."""
    match kind.name:
        case "LITERAL":
            return re.escape(chr(value))
        case "NOT_LITERAL":
            return f"[^{re.escape(chr(value))}]"
        case "IN":
            return f"[{''.join(_char_node_to_regex(*member) for member in value)}]"
        case "RANGE":
            return "-".join(re.escape(chr(endpoint)) for endpoint in value)
        case "CATEGORY":
            return _CATEGORIES[value.name]
    return {"ANY": ".", "NEGATE": "^"}[kind.name]


def _backtrack(compiled: re.Pattern, title: str) -> bool | None:
    """Return whether Python's engine finds a match, or None if inconclusive within the step budget.

    The handler leaves a new signal pending each time it returns, so it runs at every signal check.
    The number of handler calls therefore measures the engine's steps.
    """
    max_steps = STEPS_PER_TITLE + STEPS_PER_CHARACTER * len(title)
    signals = repeat(signal.SIGPROF, max_steps // _STEPS_PER_POLL)
    interrupts, is_searching = map(_thread.interrupt_main, signals), True

    def handle_signal(*_) -> None:
        if is_searching:
            # Send the signal by advancing the iterator: after a direct call, the interpreter would
            # handle it immediately.
            for _ in interrupts:
                return
            raise InterruptedError

    previous_handler = signal.signal(signal.SIGPROF, handle_signal)
    try:
        handle_signal()
        return compiled.search(title) is not None
    except (InterruptedError, SystemError):
        # The engine raises SystemError when it loses track of a group in a possessive repetition.
        return None
    finally:
        is_searching = False
        signal.signal(signal.SIGPROF, previous_handler)
