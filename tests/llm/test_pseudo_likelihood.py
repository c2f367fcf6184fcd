"""Tests for the window network's numerical correctness and pseudo-likelihood scoring of held-out text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import pseudo_likelihood, queries
from millrace.llm.pseudo_likelihood import (
    LanguageModel,
    score_documents,
    tokenize,
    train_model,
)
from millrace.llm.window_network import CONTEXT_RADIUS, WindowNetwork
from tests.llm.support import (
    make_documents_df,
    collect_ordered,
    generate_prose,
    make_documents_from_texts,
)
from tests.support import values


def plain_tokens(text: str) -> list[bytes]:
    return re.findall(
        rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\x00-\x20]+", text.encode().lower()
    )


def generate_word_pairs(rng: random.Random, n_pairs: int = 100) -> str:
    """Generate word pairs: only right context predicts the first word, and only left context predicts the second."""
    return " ".join(
        f"open{pair_id} shut{pair_id}" for pair_id in rng.choices(range(10), k=n_pairs)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    return train_model(
        make_documents_from_texts(
            spark, *(generate_word_pairs(rng) for _ in range(400))
        ),
        epochs=2,
        batch_tokens=128,
    )


@pytest.fixture
def network() -> WindowNetwork:
    untrained = WindowNetwork.untrained(1000 // np.arange(1, 200))
    return untrained.with_vector(
        np.random.default_rng(0).normal(0, 0.4, len(untrained.vector()))
    )


@given(st.lists(st.text("aZ9é,. \n\0"), min_size=1))
@settings(deadline=None, database=None)
def test_tokenize_matches_reference_regex(texts):
    tokens, offsets = tokenize(pa.array(texts))
    assert [
        tokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_tokens, texts))


def test_token_probabilities_sum_to_one(network):
    contexts = np.tile([3, 199, 0, 50], (199, 1))
    assert np.exp(
        network.log_probabilities(contexts, np.arange(199))
    ).sum() == pytest.approx(1, abs=1e-5)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(0, 200, (60, 2 * CONTEXT_RADIUS)), np.sort(
        rng.integers(0, 199, 60)
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        weights = {
            key: array.astype(np.float64) for key, array in network.weights.items()
        }
        weights[name] += delta
        return (
            -WindowNetwork(weights, network.class_bounds)
            .log_probabilities(*batch)
            .sum()
        )

    for name, gradient in network.gradients(*batch).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_uses_bidirectional_context_and_penalizes_shuffled_text(spark, model):
    rng = random.Random(1)
    held_out = generate_word_pairs(rng)
    shuffled = " ".join(rng.sample(held_out.split(), 200))
    held_out_perplexity, shuffled_perplexity = collect_ordered(
        score_documents(make_documents_from_texts(spark, held_out, shuffled), model),
        "pseudo_perplexity",
    )
    # A unidirectional model could not reach a perplexity below sqrt(10).
    assert held_out_perplexity < 1.2 and shuffled_perplexity > 20


def test_score_sums_log_probabilities_of_individually_masked_tokens(spark, model):
    texts = [
        "open1 shut1 Unheard-of open2",
        "shut3",
        generate_word_pairs(random.Random(2), 9),
    ]
    vocabulary = model.vocabulary.to_pylist()
    expected = []
    for tokens in map(plain_tokens, texts):
        token_ids = [
            vocabulary.index(token) + 1 if token in vocabulary else 0
            for token in tokens
        ]
        padded = np.pad(token_ids, CONTEXT_RADIUS, constant_values=len(vocabulary) + 1)
        contexts = [
            np.delete(
                padded[position : position + 2 * CONTEXT_RADIUS + 1], CONTEXT_RADIUS
            )[None]
            for position in range(len(token_ids))
        ]
        network_score = sum(
            model.network.log_probabilities(context, np.array([target]))[0]
            for context, target in zip(contexts, token_ids)
        )
        spelling_score = sum(
            model.spelling[[*token, 256]].sum()
            for token in tokens
            if token not in vocabulary
        )
        expected.append(network_score + spelling_score)
    actual = collect_ordered(
        score_documents(make_documents_from_texts(spark, *texts), model),
        "pseudo_log_likelihood",
    )
    assert actual == pytest.approx(expected, abs=1e-3)


def test_rare_words_rank_by_frequency_and_above_unseen_anagram(spark):
    # Synthetic data: enough filler words to fill the vocabulary, and "tsnlie" as an unseen anagram of "listen".
    fillers = " ".join(
        f"filler{i}" for i in range(pseudo_likelihood.VOCABULARY_SIZE + 1000)
    )
    trained_model = train_model(
        make_documents_from_texts(
            spark, *[f"{fillers} listen"] * 20, f"{fillers} silent"
        )
    )
    scored_df = score_documents(
        make_documents_from_texts(spark, "listen", "silent", "tsnlie"), trained_model
    )
    assert collect_ordered(scored_df, "n_rare_tokens") == [1, 1, 1]
    frequent_score, singleton_score, unseen_score = collect_ordered(
        scored_df, "pseudo_log_likelihood"
    )
    assert frequent_score > singleton_score + 1 and singleton_score > unseen_score + 5


def test_rare_words_are_used_as_context_and_targets(spark):
    rng = random.Random(3)
    train_df = make_documents_from_texts(
        spark, *(generate_word_pairs(rng) for _ in range(400))
    )
    trained_model = train_model(train_df, vocabulary_size=2, epochs=2, batch_tokens=128)
    held_out = generate_word_pairs(rng)
    shuffled = " ".join(rng.sample(held_out.split(), 200))
    held_out_perplexity, shuffled_perplexity = collect_ordered(
        score_documents(
            make_documents_from_texts(spark, held_out, shuffled), trained_model
        ),
        "pseudo_perplexity",
    )
    assert held_out_perplexity < 1.2 and shuffled_perplexity > 20


def test_rare_token_scores_include_within_class_probability_across_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(pseudo_likelihood, "LOT_BYTES", 1500)
    texts = [generate_prose(random.Random(seed), seed % 5 * 30) for seed in range(40)]
    trained_model = train_model(
        make_documents_from_texts(spark, *texts[:30]), vocabulary_size=5
    )
    token_counts = Counter(plain_tokens(" ".join(texts[:30])))
    expected = []
    class_totals = np.bincount(
        trained_model.lexicon.encode(pa.array(list(token_counts))).outputs,
        list(token_counts.values()),
    )
    for tokens in map(plain_tokens, texts):
        inputs, outputs, is_rare = trained_model.lexicon.encode(
            pa.array(tokens, pa.binary())
        )
        padded = np.pad(inputs, CONTEXT_RADIUS, constant_values=len(class_totals))
        score = 0.0
        for position, token in enumerate(tokens):
            context = np.delete(
                padded[position : position + 2 * CONTEXT_RADIUS + 1], CONTEXT_RADIUS
            )[None]
            score += trained_model.network.log_probabilities(
                context, outputs[position : position + 1]
            )[0]
            if is_rare[position]:
                log_weight = (
                    math.log(token_counts[token])
                    if token in token_counts
                    else trained_model.spelling[[*token, 256]].sum()
                )
                score += log_weight - math.log(class_totals[outputs[position]] + 1)
        expected.append(score)
    actual = collect_ordered(
        score_documents(make_documents_from_texts(spark, *texts), trained_model),
        "pseudo_log_likelihood",
    )
    assert actual == pytest.approx(expected, abs=1e-3)


def test_job_scores_every_token_of_every_document(spark, corpus, sample_texts):
    rows = values(
        queries.language_model_scores(spark, corpus),
        "doc_id",
        "n_tokens",
        "pseudo_perplexity",
    )
    assert [row[:2] for row in rows] == [
        (doc_id, len(plain_tokens(text)))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert all(1 < row[2] < math.inf for row in rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        (3, "a b"),
        (3, "a b"),
        (4, "a b " * 300_000),
        (5, "x" * 100_000),
    ]
    documents_df = make_documents_df(spark, rows).withColumn("n_tokens", F.lit("own"))
    scored_df = score_documents(
        documents_df, train_model(documents_df, vocabulary_size=2)
    )
    actual = values(
        scored_df,
        "doc_id",
        "n_tokens",
        "n_rare_tokens",
        "pseudo_log_likelihood",
        "pseudo_perplexity",
    )
    assert actual[:3] == [(doc_id, 0, 0, 0.0, None) for doc_id in (None, 1, 2)]
    assert [row[1:3] for row in actual[3:]] == [(2, 0), (2, 0), (600_000, 0), (1, 1)]
    assert actual[3] == pytest.approx(actual[4])


def test_empty_training_set_falls_back_to_byte_level_scoring(spark):
    fallback_model = train_model(make_documents_from_texts(spark))
    assert (
        score_documents(make_documents_from_texts(spark), fallback_model).collect()
        == []
    )
    scores = collect_ordered(
        score_documents(make_documents_from_texts(spark, "ab"), fallback_model),
        "pseudo_log_likelihood",
    )
    assert scores == pytest.approx([-3 * math.log(257)])
