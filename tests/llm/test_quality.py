"""Tests for quality metrics, policies and rule ablations against row-by-row Python reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from millrace.llm import quality, queries
from millrace.llm.measurements import WordLists
from millrace.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    collect_ordered,
    generate_prose,
    make_documents_from_texts,
)
from tests.support import get_executed_plan, values

COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_prose(random.Random(0), 200)


def plain_measurements(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        n_dup_lines,
        len(repeated_positions),
    )


def keeps(policy: quality.Policy, failure_bits: int) -> bool:
    return (
        not failure_bits & policy.hard
        and (failure_bits & policy.soft).bit_count() <= policy.tolerated
    )


def test_job_matches_reference_metrics_and_quality_labels(spark, corpus, sample_texts):
    labels = dict(
        values(queries.read_corpus_table(spark, corpus, "labels"), "doc_id", "quality")
    )
    rows = queries.quality_verdicts(spark, corpus).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert tuple(row[name] for name in COLUMNS) == plain_measurements(
            sample_texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept_if_standard == (
            not row.base_failed and bool(labels.get(row.doc_id, row.kept_if_standard))
        )
        assert row.kept == (
            row.kept_if_standard and "repeated_abuse" not in row.failed_rules
        )


def test_only_toxic_documents_are_rejected_for_abuse(spark, corpus):
    labeled_df = queries.quality_verdicts(spark, corpus).join(
        queries.read_corpus_table(spark, corpus, "labels"), "doc_id"
    )
    assert set(values(labeled_df.filter("kept_if_standard AND NOT kept"), "toxic")) == {
        1
    }


def test_abuse_filter_requires_multiple_matches_from_configured_word_list(spark):
    # The abusive texts are synthetic test data.
    documents_df = make_documents_from_texts(
        spark,
        f"{CLEAN_TEXT} Take out the trash.",
        f"{CLEAN_TEXT} Stupid idiot!",
        f"{CLEAN_TEXT} Knave, knave!",
    )
    assert values(quality.filter_by_policy(documents_df), "doc_id") == [0, 2]
    custom_word_lists = WordLists(abusive_words=frozenset({"knave"}))
    assert values(
        quality.filter_by_policy(documents_df, words=custom_word_lists), "doc_id"
    ) == [0, 1]


def test_ablation_job_counts_match_quality_verdicts(spark, corpus):
    verdicts = queries.quality_verdicts(spark, corpus).collect()
    report_df = queries.quality_rule_ablations(spark, corpus).filter(
        F.col("policy_version") == quality.CIVIL.version
    )
    failure_counts = Counter(
        name for row in verdicts for name in row.failed_rules.split(",")
    )
    expected = [
        (rule.name, failure_counts[rule.name], sum(row.kept for row in verdicts))
        for rule in quality.RULES
    ]
    assert values(report_df, "rule", "n_failing", "n_kept") == sorted(expected)


def test_metrics_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n\t\n \n",
        "é😀\xa0<b>\x1c",
        "a\na\r\na\n\n\na",
        "a " * 8,
        "a " * 9,
        f"{CLEAN_TEXT} x {CLEAN_TEXT[:99]}",
    ]
    texts.append(generate_prose(random.Random(1), 100_000) * 2)
    actual = values(
        quality.evaluate_rules(make_documents_from_texts(spark, *texts)),
        "doc_id",
        *COLUMNS,
    )
    assert [row[1:] for row in actual] == list(map(plain_measurements, texts))


def test_each_rule_flags_violating_text(spark):
    words = CLEAN_TEXT.split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 200, 10)]
    # The corrupted and abusive texts are synthetic test data.
    text_by_rule = {
        "too_short": lines[0],
        "repeated_windows": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "symbols": " | ".join(words),
        "duplicate_lines": "\nRead more\n".join(lines),
        "word_length": " ".join(line.replace(" ", "") for line in lines),
        "shouting": CLEAN_TEXT.upper(),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "dominant_word": " buy ".join(words),
        "broken_encoding": CLEAN_TEXT.replace("e", "�"),
        "small_vocabulary": " ".join(random.Random(0).choices(words[:20], k=300)),
        "few_stop_words": " ".join(word for word in words if len(word) > 5),
        "digits": " 1234 ".join(words),
        "bullet_list": "\n- ".join(["", *lines]),
        "cut_off_lines": "...\n".join(lines),
        "abusive": f"{CLEAN_TEXT} Idiot!",
        "repeated_abuse": f"{CLEAN_TEXT} Trottel! Imbécile!",
    }
    verdicts_df = quality.apply_policy(
        quality.evaluate_rules(
            make_documents_from_texts(spark, CLEAN_TEXT, *text_by_rule.values())
        ),
        quality.STRICT,
    )
    clean_failures, *failures_per_text = collect_ordered(verdicts_df, "failed_rules")
    assert clean_failures == "" and list(text_by_rule) == [
        rule.name for rule in quality.RULES
    ]
    assert [
        name
        for name, failed_rules in zip(text_by_rule, failures_per_text)
        if name not in failed_rules.split(",")
    ] == []
    assert collect_ordered(verdicts_df, "kept") == [True] + [False] * len(text_by_rule)


def test_ablations_match_modified_policies(spark):
    rng = random.Random(0)
    rows = [
        (sum(1 << bit for bit in range(16) if rng.random() < 0.1), rng.randrange(99))
        for _ in range(500)
    ]
    report_df = quality.compute_rule_ablations(
        create_local_df(spark, rows, "failure_bits long, n_words long")
    )
    actual = {(row.policy_version, row.rule): row[2:] for row in report_df.collect()}
    for policy in quality.POLICIES:
        for rule in quality.RULES:
            mask = 1 << rule.bit
            ablated_policy = replace(
                policy, hard=policy.hard & ~mask, soft=policy.soft & ~mask
            )
            n_kept = sum(keeps(policy, bits) for bits, _ in rows)
            recovered_word_counts = [
                n_words
                for bits, n_words in rows
                if keeps(ablated_policy, bits) and not keeps(policy, bits)
            ]
            n_dropped_if_hard = n_kept - sum(
                keeps(replace(policy, hard=policy.hard | mask), bits)
                for bits, _ in rows
            )
            n_failing = sum(bool(bits & mask) for bits, _ in rows)
            assert actual[policy.version, rule.name] == (
                n_kept,
                n_failing,
                len(recovered_word_counts),
                sum(recovered_word_counts),
                n_dropped_if_hard,
            )


def test_policy_uses_stored_rule_results_without_reading_text(spark, tmp_path):
    rules = [
        quality.Rule(62, "long", "n_words > 100"),
        quality.Rule(0, "undecided", "CAST(NULL AS boolean)"),
    ]
    rule_results_df = quality.build_rule_results(
        make_documents_from_texts(spark, CLEAN_TEXT, None),
        str(tmp_path / "ledger"),
        rules,
    )
    verdicts_df = quality.apply_policy(
        rule_results_df,
        quality.Policy("own", quality.rule_mask(["long"], rules)),
        rules,
    )
    assert values(verdicts_df, "failure_bits", "kept", "policy_version") == [
        (0, True, "own"),
        (2**62, False, "own"),
    ]
    assert "Python" not in get_executed_plan(verdicts_df)
    with pytest.raises(ValueError, match="bit of its own"):
        quality.evaluate_rules(rule_results_df, [rules[0], rules[0]])


def test_filter_computes_metrics_once_and_preserves_duplicates_null_ids_and_colliding_columns(
    spark,
):
    documents_df = make_documents_df(
        spark,
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None), (3, "")],
    )
    colliding_columns = {
        "n_words": F.lit("own"),
        "failure_bits": F.lit(None).cast("int"),
    }
    filtered_df = quality.filter_by_policy(documents_df.withColumns(colliding_columns))
    assert values(filtered_df, "doc_id", *colliding_columns) == [
        (None, "own", None),
        (1, "own", None),
        (1, "own", None),
    ]
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_empty_input_produces_empty_rule_results(spark, tmp_path):
    assert (
        quality.compute_rule_ablations(
            quality.build_rule_results(
                make_documents_from_texts(spark), str(tmp_path / "ledger")
            )
        ).collect()
        == []
    )
