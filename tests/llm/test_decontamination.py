"""Test benchmark overlap detection against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from millrace.llm import decontamination, queries
from millrace.llm.decontamination import Benchmark
from millrace.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    collect_ordered,
    generate_prose,
    make_documents_from_texts,
)
from tests.support import get_executed_plan, values

QUESTION = "Which of the two trains, leaving at 9:15, reaches Zürich first and why?"


def reference_overlap(text: str | None, items) -> tuple[int, int, list[str]]:
    def tokenize(value):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda m: m[0].lower(), value or ""),
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def make_benchmark(spark, items, **options) -> Benchmark:
    return Benchmark(
        create_local_df(spark, items, "item_id long, text string"), **options
    )


def test_overlap_job_matches_reference_implementation(spark, corpus, sample_texts):
    items = values(
        queries.read_corpus_table(spark, corpus, "benchmark"), "item_id", "text"
    )
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        n_words, n_hit, item_ids = reference_overlap(text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    result = queries.benchmark_overlap(spark, corpus)
    assert values(result, *result.columns) == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 3000])
def test_handles_edge_cases_with_single_or_multiple_broadcasts(
    spark, max_broadcast_bytes
):
    long_text = generate_prose(random.Random(0), 50_000)
    items = [
        (2, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (3, "Short ONE"),
        (3, "é"),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, "no name"), (6, long_text[-150:])]
    texts = [
        None,
        "",
        QUESTION.upper(),
        f"so: {QUESTION.lower()} {QUESTION}",
        QUESTION[:40],
        QUESTION[40:],
        "short",
    ]
    texts += ["one", "a short_one, É é", "no name", "no name", long_text]
    result = make_benchmark(spark, items, max_broadcast_bytes=max_broadcast_bytes).find(
        make_documents_from_texts(spark, *texts)
    )
    assert result.columns == [
        "doc_id",
        "text",
        "n_words",
        "n_hit",
        "matches",
        "item_ids",
        "hit_spans",
    ]
    expected = [
        (doc_id, *reference_overlap(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert values(result, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(decontamination, "xxh3_64_intdigest", lambda word: 1)
    ngrams = {b"b c": ("1",)}
    results = decontamination._scan_texts(
        [b"a b c d", b"c b"], [[], []], ngrams, decontamination._build_hash_sets(ngrams)
    )
    assert [result[1] for result in results] == [2, 0]


def test_removes_contaminated_spans(spark):
    documents = make_documents_from_texts(
        spark, f"Ünd {QUESTION} Then {QUESTION}", "clean", None, ""
    )
    cleaned = make_benchmark(spark, [(1, QUESTION)]).remove_spans(documents)
    assert collect_ordered(cleaned, "text") == ["Ünd ? Then ?", "clean", None, ""]


def test_drops_contaminated_documents_without_shuffle_and_preserves_other_rows(spark):
    documents = make_documents_df(
        spark, [(1, QUESTION), (2, "fine"), (2, "fine"), (None, None)]
    )
    documents = documents.withColumn("n_hit", F.lit(7))
    cleaned = make_benchmark(spark, [(1, QUESTION)]).drop_documents(documents)
    assert values(cleaned, *cleaned.columns) == [
        (None, None, 7),
        (2, "fine", 7),
        (2, "fine", 7),
    ]
    assert "Exchange" not in get_executed_plan(cleaned)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert collect_ordered(
        make_benchmark(spark, []).find(make_documents_from_texts(spark, QUESTION)),
        "n_hit",
    ) == [0]
    assert (
        make_benchmark(spark, [(1, QUESTION)])
        .find(make_documents_from_texts(spark))
        .collect()
        == []
    )
