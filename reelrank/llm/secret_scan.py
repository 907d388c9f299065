"""Detect and redact credentials in text.

Matches of the high-confidence rules are always reported. A character-level network scores every
candidate in context and adds those whose calibrated probability meets the threshold for their kind.
"""

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelrank.llm.batches import map_texts
from reelrank.llm.char_network import NetworkWeights, fit_network, predict_logits
from reelrank.llm.secret_candidates import (
    CANDIDATE_KINDS,
    RULE_KINDS,
    Candidate,
    find_candidates_batch,
)
from reelrank.llm.secret_examples import generate_findings
from reelrank.llm.training import optimize_with_adam, sigmoid
from reelrank.operators.ranking import top_k

FINDING_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_CANDIDATES_SCHEMA = "array<struct<kind:string,start:int,end:int,before:string,value:string,after:string>>"
_SECRETS_SCHEMA = "array<struct<kind:string,start:int,end:int,probability:double>>"
# A kind with fewer held-out secrets than this uses a threshold computed across all kinds.
_MIN_SECRETS_PER_KIND = 30
_CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class SecretScanner:
    """Network weights, Platt scaling parameters and a threshold for each candidate kind."""

    weights: NetworkWeights
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        """Return the probability that each ``(before, value, after)`` finding is a secret."""
        return sigmoid(
            self.slope * predict_logits(self.weights, findings) + self.intercept
        )

    def scan(self, texts: pa.Array) -> list[list[tuple[Candidate, float]]]:
        """Return the detected secrets and their probabilities for each text in a batch."""
        candidates_per_text = find_candidates_batch(texts)
        probs = iter(
            self.probabilities(
                [c.in_context for candidates in candidates_per_text for c in candidates]
            ).tolist()
        )
        return [
            [
                pair
                for pair in zip(candidates, probs)
                if pair[1] >= self.thresholds.get(pair[0].kind, 0)
            ]
            for candidates in candidates_per_text
        ]


def find_secrets(
    docs: DataFrame, scanner: SecretScanner, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end, probability)``, sorted by start, then kind.

    Offsets are code points into the full text, with the end exclusive; spans may overlap. Null or
    empty text has no spans. All rows are preserved, an existing ``secrets`` column is replaced, and
    no shuffle is needed. Empty input produces empty output.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_SECRETS_SCHEMA))

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        spans = [
            [(*secret[:3], prob) for secret, prob in secrets]
            for secrets in scanner.scan(texts)
        ]
        return [pa.array(spans, arrow_type)]

    return map_texts(docs, text_col, scan_batch, f"secrets {_SECRETS_SCHEMA}")


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    mask: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``redacted`` column with the :func:`find_secrets` spans replaced by ``mask``.

    Overlapping spans share one mask. The result is null where the text is null.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        scanned = zip(texts, scanner.scan(texts))
        redacted = [
            _mask_secrets(text.as_py(), secrets, mask) if secrets else None
            for text, secrets in scanned
        ]
        return [pa.array(redacted, texts.type)]

    redacted_df = map_texts(docs, text_col, redact_batch, "redacted string")
    return redacted_df.withColumn("redacted", F.coalesce("redacted", text_col))


def format_spans(secrets: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def list_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one ``(kind, start, end, before, value, after)`` row per candidate, for labelling."""
    arrow_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_SCHEMA))
    candidates_df = map_texts(
        docs.select(text_col),
        text_col,
        lambda texts: [pa.array(find_candidates_batch(texts), arrow_type)],
        f"candidates {_CANDIDATES_SCHEMA}",
    )
    return candidates_df.select(F.inline("candidates"))


def bootstrap_findings(
    docs: DataFrame,
    max_per_label: int = 500,
    n_synthetic: int = 6000,
    text_col: str = "text",
) -> DataFrame:
    """Build training findings for a corpus that has no manual labels yet.

    Up to ``max_per_label`` rule matches in ``docs`` are labelled as secrets, and up to as many
    candidates without letters as non-secrets. ``n_synthetic`` generated examples add formats that
    the rules do not cover.
    """
    is_rule_match = F.col("kind").isin(*RULE_KINDS)
    high_confidence_df = (
        list_candidates(docs, text_col)
        .filter(is_rule_match | ~F.col("value").rlike("[A-Za-z]"))
        .select("kind", "before", "value", "after", is_rule_match.alias("is_secret"))
        .distinct()
    )
    sample_df = top_k(
        high_confidence_df,
        max_per_label,
        [F.xxhash64(*high_confidence_df.columns)],
        ["is_secret"],
    ).drop("rank")
    examples = pa.table(
        list(zip(*generate_findings(n_synthetic))) or [[]] * 5, sample_df.columns
    )
    return sample_df.unionByName(
        docs.sparkSession.createDataFrame(examples, FINDING_SCHEMA)
    )


def fit_scanner(
    findings: DataFrame,
    recall: float = 0.98,
    max_findings: int = 20_000,
    max_length: int = 2_000,
    steps: int = 700,
) -> SecretScanner:
    """Train a scanner on ``(kind, before, value, after, is_secret)`` rows, ignoring null labels.

    Uses at most ``max_findings`` distinct rows of at most ``max_length`` characters, sampled by
    hash. A quarter of the values are held out to calibrate the logits (Platt, 1999). Each threshold
    is lowered from 0.5 as far as needed to reach ``recall`` on the held-out secrets. Unless the
    holdout set contains both labels, the scanner reports rule matches only.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    valid_df = (
        findings.select(
            "kind", "before", "value", "after", F.col("is_secret").cast("boolean")
        )
        .dropna(subset="is_secret")
        .fillna("")
        .filter(F.length(F.concat("kind", "before", "value", "after")) <= max_length)
        .distinct()
    )
    rows = valid_df.orderBy(F.xxhash64(*valid_df.columns)).take(max_findings)
    splits = {True: [], False: []}
    for row in rows:
        splits[zlib.crc32(row.value.encode()) < _CALIBRATION_FRACTION * 2**32].append(
            row
        )
    holdout_rows, train_rows = splits.values()
    weights = fit_network(
        [row[1:4] for row in train_rows], _extract_labels(train_rows), steps
    )
    is_secret = _extract_labels(holdout_rows)
    if is_secret.all() or not is_secret.any():
        return SecretScanner(
            weights, 0.0, 0.0, dict.fromkeys(CANDIDATE_KINDS, math.inf)
        )
    logits = predict_logits(weights, [row[1:4] for row in holdout_rows])
    slope, intercept = calibrate(logits, is_secret)
    secret_probs = sigmoid(slope * logits + intercept)[is_secret]
    kinds = np.array([row.kind for row in holdout_rows])[is_secret]
    thresholds = {}
    for kind in CANDIDATE_KINDS:
        kind_probs = secret_probs[kinds == kind]
        probs = kind_probs if len(kind_probs) >= _MIN_SECRETS_PER_KIND else secret_probs
        thresholds[kind] = min(0.5, find_recall_threshold(probs, recall))
    return SecretScanner(weights, slope, intercept, thresholds)


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept for ``logits`` against boolean ``labels``."""
    n_true, n_false = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_true + 1) / (n_true + 2), 1 / (n_false + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.array([1.0, 0.0])

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        return [
            (sigmoid(inputs[batch] @ coefs) - targets[batch])
            @ inputs[batch]
            / len(batch)
        ]

    optimize_with_adam(
        [coefs],
        compute_gradients,
        len(logits),
        steps=400,
        batch_size=len(logits),
        rate=0.05,
    )
    return float(coefs[0]), float(coefs[1])


def find_recall_threshold(secret_scores: np.ndarray, recall: float) -> float:
    """Return the highest threshold that achieves at least ``recall`` on ``secret_scores``."""
    return float(np.sort(secret_scores)[-math.ceil(recall * len(secret_scores))])


def _extract_labels(rows: list) -> np.ndarray:
    return np.array([row.is_secret for row in rows], bool)


def _mask_secrets(text: str, secrets: list[tuple[Candidate, float]], mask: str) -> str:
    parts, cursor = [], 0
    for secret, _ in secrets:
        if secret.start >= cursor:
            parts += text[cursor : secret.start], mask
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
