"""Find potential secrets in text: strict rule matches, plus heuristic candidates for scoring."""

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.char_network import AFTER, BEFORE

RULE_KINDS = ("assign", "access", "hex")
CANDIDATE_KINDS = ("token", "value")
KINDS = RULE_KINDS + CANDIDATE_KINDS

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
# Each rule has a pattern whose capture group is the secret, and a minimum length for that group.
_RULES = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
# A token is a long run of characters commonly used in keys. A value follows ":" or "=".
_CANDIDATE_PATTERNS = {
    "token": re.compile(r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2})"),
    "value": re.compile(r"""[:=] ?["']?(?!//)([A-Za-z0-9!#$%*+/^_~.-]{8,})"""),
}
# Exclude plain words by requiring a digit or a lowercase letter followed by an uppercase one.
_DIGIT_OR_MIXED_CASE = re.compile(r"[0-9]|[a-z][A-Z]")
# Cheap prefilter that matches every text containing a candidate.
_PREFILTER_PATTERN = (
    rf"{_DIGIT_OR_MIXED_CASE.pattern}|{_ASSIGNMENT_PATTERN}|AKIA|[a-f]{{32}}"
)


class Candidate(NamedTuple):
    """A span in code points (end exclusive), with the value and context passed to the network."""

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str

    @property
    def in_context(self) -> tuple[str, str, str]:
        """The value and its surrounding context, as ``(before, value, after)``."""
        return self.before, self.value, self.after


def find_candidates_batch(texts: pa.Array) -> list[list[Candidate]]:
    """Return the result of :func:`find_candidates` for each text in a batch."""
    candidates = [[] for _ in range(len(texts))]
    passes_prefilter = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    for idx in np.flatnonzero(passes_prefilter):
        candidates[idx] = find_candidates(texts[idx].as_py())
    return candidates


def find_candidates(text: str) -> list[Candidate]:
    """Return all rule matches, plus heuristic candidates not contained in another span.

    Results are sorted by start offset, then kind. Each rule yields its leftmost non-overlapping
    matches, excluding those below its minimum length. An assignment's span starts at its keyword.
    """
    candidates = [
        _build_candidate(kind, match, match.span())
        for kind, (pattern, min_length) in _RULES.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        candidates.sort(key=_candidate_sort_key)
        starts = [candidate.start for candidate in candidates]
        max_ends = list(
            accumulate((candidate.end for candidate in candidates), max, initial=0)
        )
        candidates += (
            _build_candidate(kind, match, match.span(1))
            for match in pattern.finditer(text)
            if _DIGIT_OR_MIXED_CASE.search(match[1])
            and match.end(1) > max_ends[bisect_right(starts, match.start(1))]
        )
    return sorted(candidates, key=_candidate_sort_key)


def _build_candidate(kind: str, match: re.Match, span: tuple[int, int]) -> Candidate:
    text, (start, end) = match.string, match.span(1)
    return Candidate(
        kind,
        *span,
        text[max(0, start - BEFORE) : start],
        match[1],
        text[end : end + AFTER],
    )


def _candidate_sort_key(candidate: Candidate) -> tuple[int, int]:
    return candidate.start, KINDS.index(candidate.kind)
