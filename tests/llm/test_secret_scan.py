"""Tests for secret scanning: high-confidence regex matches and classifier quality on held-out findings.

All credentials in this file are fake test data.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, secret_network, secret_scan
from millrace.llm.learning import bounded_sample
from millrace.llm.secret_candidates import HIGH_CONFIDENCE_KINDS
from millrace.llm.secret_examples import generate_synthetic_findings
from tests.llm.support import (
    make_documents_df,
    collect_ordered,
    generate_prose,
    make_documents_from_texts,
)
from tests.support import values

TOKEN = "Zq8vN2xLw7Kp0RtY5bHs3JdM9cFg"


@pytest.fixture(scope="module")
def model(spark) -> secret_scan.SecretModel:
    return secret_scan.train_model(generate_synthetic_findings(spark))


def plain_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_reports_all_high_confidence_spans_without_false_positives(
    spark, data_root
):
    corpus = str(data_root / "sf0.01")
    sample_texts = dict(
        values(queries.read_corpus_table(spark, corpus, "documents"), "doc_id", "text")
    )
    rows = queries.secret_findings(spark, corpus).collect()
    assert len(rows) == len(sample_texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = plain_spans(sample_texts[row.doc_id], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_KINDS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_job_includes_key_name_in_assignment_span(spark, tmp_path):
    documents_df = make_documents_df(
        spark,
        [(1, f'😀 token = "{"0a" * 8}"'), (2, f"{'0' * 15}api_key=AKIA{'Z' * 14}")],
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = ["assign:2:27,hex:11:27", "hex:0:16,assign:15:41,access:23:41"]
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, expected, strict=True):
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if span.startswith(HIGH_CONFIDENCE_KINDS)
            )
            == spans
        )
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_high_confidence_spans_match_reference_on_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        f"😀é API_KEY' : '{'ab' * 8}'",
        'token=secret: "ghijklmnopqrstuv"',
        "toKen=ghijklmnopqrstuv",
    ]
    texts += [
        f"AKIA{'Z' * 13} AKIA{'1' * 16}",
        f"passwd=ghijklmnopq {'f' * 15}",
        "0" * 300_000,
    ]
    texts.append(f"{generate_prose(random.Random(0), 200_000)} secret:{TOKEN}")
    actual = collect_ordered(
        secret_scan.find_secrets(make_documents_from_texts(spark, *texts), model),
        "secrets",
    )
    assert [
        [finding[:3] for finding in findings if finding.kind in HIGH_CONFIDENCE_KINDS]
        for findings in actual
    ] == list(map(plain_spans, texts))


def test_classifier_detects_additional_secrets_and_ignores_benign_strings(spark, model):
    secret_texts = [
        f"use {TOKEN} to sign in",
        "db_pass = 'k9!Tz#4qLw'",
        "postgres://app:Xk29!pqLm@db.example.org/shop",
        f"-----BEGIN PRIVATE KEY-----\n{TOKEN}{TOKEN[::-1]}\n-----END PRIVATE KEY-----",
    ]
    benign_texts = [
        "the Donaudampfschifffahrtsgesellschaft was founded",
        "class AbstractSingletonProxyFactoryBean extends",
        "see https://example.org/docs/getting-started/installation now",
        "password = ${DB_PASSWORD}",
        "request 123e4567-e89b-12d3-a456-426614174000 failed",
    ]
    assert collect_ordered(
        secret_scan.redact_secrets(
            make_documents_from_texts(spark, *secret_texts, *benign_texts), model, "#"
        ),
        "text",
    ) == [
        "use # to sign in",
        "db_pass = '#'",
        "postgres://app:#@db.example.org/shop",
        "-----BEGIN PRIVATE KEY-----\n#\n-----END PRIVATE KEY-----",
        *benign_texts,
    ]


def test_held_out_recall_precision_and_calibration(spark, model):
    rows = (
        generate_synthetic_findings(spark, 4000, seed=1)
        .filter(~F.col("kind").isin(*HIGH_CONFIDENCE_KINDS))
        .collect()
    )
    labels = np.array([row.is_secret for row in rows])
    scores = model.probabilities([row[1:4] for row in rows])
    predictions = scores >= [model.thresholds[row.kind] for row in rows]
    assert predictions[labels].mean() > 0.98 and labels[predictions].mean() > 0.97
    assert abs(scores.mean() - labels.mean()) < 0.01


def test_lowers_thresholds_to_meet_min_recall_on_noisy_labels(spark):
    noisy_df = generate_synthetic_findings(spark, 2000).withColumn(
        "is_secret", F.col("is_secret") | (F.hash("before") % 9 == 0)
    )
    noisy_df = noisy_df.select("before", "value", "after", "kind", "is_secret")
    trained_model = secret_scan.train_model(
        noisy_df, min_recall=0.97, max_examples=1600, steps=100
    )
    held_out = [
        row[:3]
        for row in bounded_sample(noisy_df, 400)
        if row.is_secret and row.kind == "token"
    ]
    assert trained_model.thresholds["token"] < 0.5
    assert (
        trained_model.probabilities(held_out)
        >= trained_model.thresholds["token"] - 1e-6
    ).mean() >= 0.97


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(secret_network, "POSITIONS_AT_ONCE", 7)
    rng = np.random.default_rng(0)
    examples = [("key=", TOKEN, ""), ("", "plain", " é")]
    labels = np.array([1, 0])
    weights = secret_network.init_weights(rng)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        logits = secret_network.logits(
            weights | {name: weights[name] + delta}, examples
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in secret_network.gradients(weights, examples, labels).items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=0.03)


def test_redaction_handles_overlaps_nulls_duplicates_column_collisions_and_empty_input(
    spark, model
):
    secret_text = f'é token = "{"0a" * 20}" x'
    documents_df = make_documents_df(
        spark, [(1, secret_text), (1, secret_text), (None, None), (2, "")]
    ).withColumn("secrets", F.lit("own"))
    expected = [
        (None, None, "own"),
        *[(1, 'é token = "[REDACTED]" x', "own")] * 2,
        (2, "", "own"),
    ]
    assert (
        values(secret_scan.redact_secrets(documents_df, model), *documents_df.columns)
        == expected
    )
    assert secret_scan.find_secrets(documents_df, model).columns == documents_df.columns
    assert (
        secret_scan.find_secrets(make_documents_from_texts(spark), model).collect()
        == []
    )
    with pytest.raises(ValueError, match="more secrets"):
        secret_scan.train_model(generate_synthetic_findings(spark, 0))
