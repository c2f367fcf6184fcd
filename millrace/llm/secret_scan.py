"""Find and redact credentials.

Pattern matching generates candidates (:mod:`millrace.llm.secret_candidates`), and a character-level CNN scores each
one in context (:mod:`millrace.llm.secret_network`). Matches of high-confidence patterns are always reported; the
others are reported if their calibrated probability meets the threshold for their kind.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import secret_network
from millrace.llm.batches import map_texts, merge_ranges, temp_column_name
from millrace.llm.learning import Weights, bounded_sample, sigmoid
from millrace.llm.secret_candidates import (
    HIGH_CONFIDENCE_KINDS,
    CONTEXT_CHARS,
    KINDS,
    find_candidates,
)

MAX_EXAMPLES = 50_000
MIN_RECALL = 0.99
PLACEHOLDER = "[REDACTED]"

Finding = tuple[str, int, int, float, int]


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling parameters (slope and intercept) and a decision threshold for each kind."""

    weights: Weights
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(
        self, examples: Sequence[secret_network.ValueWithContext]
    ) -> np.ndarray:
        """Return the calibrated probability that each value is a secret, given its left and right context."""
        slope, intercept = self.calibration
        return sigmoid(
            slope * secret_network.logits(self.weights, examples) + intercept
        )

    def findings(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the kind, start, stop, probability and match start of each secret in each text."""
        candidates = [
            (row, candidate)
            for row, text in enumerate(texts)
            for candidate in find_candidates(text)
        ]
        scores = self.probabilities(
            [candidate.in_context(texts[row]) for row, candidate in candidates]
        )
        findings_by_text: list[list[Finding]] = [[] for _ in texts]
        for (row, (kind, start, stop, match_start)), probability in zip(
            candidates, scores.tolist()
        ):
            if probability >= self.thresholds[kind]:
                findings_by_text[row].append(
                    (kind, start, stop, probability, match_start)
                )
        return findings_by_text


def train_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_examples: int = MAX_EXAMPLES,
    steps: int = 1500,
) -> SecretModel:
    """Train the network on 75% of the findings, then fit its calibration and thresholds on the held-out 25%.

    Args:
        findings: Reviewed candidates with ``kind``, ``before``, ``value``, ``after`` and ``is_secret``. Unlabelled
            rows are ignored, null texts are treated as empty, and rows are deduplicated.
        min_recall: The minimum recall on the held-out secrets of each kind. Thresholds are 0.5 unless this requires
            a lower value. A kind with so few secrets that one outlier would determine its threshold falls back to
            the threshold computed across all kinds.
        max_examples: The maximum number of rows to sample and collect for fitting.
        steps: The number of mini-batches to train on.
    """
    before, value, after = (
        F.coalesce(name, F.lit("")) for name in ("before", "value", "after")
    )
    n_chars = F.lit(CONTEXT_CHARS)
    columns = (
        F.right(before, n_chars),
        value,
        F.left(after, n_chars),
        F.col("kind"),
        F.col("is_secret").cast("boolean"),
    )
    labelled = findings.select(*columns).toDF(
        "before", "value", "after", "kind", "is_secret"
    )
    rows = bounded_sample(labelled.dropna(subset="is_secret"), max_examples)
    examples = [row[:3] for row in rows]
    labels = np.array([row.is_secret for row in rows], bool)
    held_out = slice(len(rows) // 4)
    training = slice(len(rows) // 4, None)
    if any(
        labels[split].all() or not labels[split].any() for split in (held_out, training)
    ):
        raise ValueError("the findings need more secrets and more harmless values")

    weights = secret_network.train(examples[training], labels[training], steps)
    logits = secret_network.logits(weights, examples[held_out])
    slope, intercept = _fit_platt_scaling(logits, labels[held_out])
    scores = sigmoid(slope * logits + intercept)[labels[held_out]]
    kinds = np.array([row.kind for row in rows[held_out] if row.is_secret])
    thresholds = dict.fromkeys(HIGH_CONFIDENCE_KINDS, 0.0)
    for kind in KINDS[len(HIGH_CONFIDENCE_KINDS) :]:
        has_enough_samples = (kinds == kind).sum() * (1 - min_recall) >= 2
        sorted_scores = np.sort(scores[kinds == kind] if has_enough_samples else scores)
        thresholds[kind] = min(
            0.5, float(sorted_scores[-math.ceil(min_recall * len(sorted_scores))])
        )
    return SecretModel(weights, (slope, intercept), thresholds)


def find_secrets(
    documents: DataFrame, model: SecretModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``stop`` and ``probability`` of each finding.

    Findings are sorted by start, then kind. The span covers the secret value; ``match_start`` also includes the
    matched prefix, such as the variable name in an assignment. Offsets are in code points, and findings of different
    kinds can overlap. A null or empty text has no findings. Rows are scanned independently without a shuffle, and an
    existing ``secrets`` column is replaced.
    """
    return_type = "array<struct<kind: string, start: int, stop: int, probability: double, match_start: int>>"
    findings = map_texts(
        text_column, lambda texts: model.findings(_decode_texts(texts)), return_type
    )
    return documents.withColumn("secrets", findings)


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    placeholder: str = PLACEHOLDER,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Replace each merged span of findings with ``placeholder``. All other text and nulls are preserved."""

    def redact(text: str, findings: list[Finding]) -> str:
        bounds = [
            0,
            *(
                pos
                for span in merge_ranges(finding[1:3] for finding in findings)
                for pos in span
            ),
            len(text),
        ]
        return placeholder.join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    def redact_batch(batch: list[bytes]) -> list[str | None]:
        texts = _decode_texts(batch)
        return [
            redact(text, findings) if findings else None
            for text, findings in zip(texts, model.findings(texts))
        ]

    redacted_column = temp_column_name()
    redacted = documents.withColumn(
        redacted_column, map_texts(text_column, redact_batch, "string")
    )
    return redacted.withColumn(
        text_column, F.coalesce(redacted_column, text_column)
    ).drop(redacted_column)


def get_reported_spans(secrets: Column) -> Column:
    """Return the spans of findings sorted by start, then kind. High-confidence findings span their whole match."""

    def to_span(finding: Column) -> Column:
        start = F.when(
            finding.kind.isin(*HIGH_CONFIDENCE_KINDS), finding.match_start
        ).otherwise(finding.start)
        kind_no = F.array_position(F.lit(list(KINDS)), finding.kind).alias("kind_no")
        return F.struct(
            start.alias("start"),
            kind_no,
            finding.kind.alias("kind"),
            finding.stop.alias("stop"),
        )

    return F.sort_array(F.transform(secrets, to_span))


def format_spans(secrets: Column) -> Column:
    """Format findings as a comma-separated list of ``kind:start:stop``."""
    return F.array_join(
        F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        ),
        ",",
    )


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the logits by Newton's method. Platt's label smoothing keeps the fit finite."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])
