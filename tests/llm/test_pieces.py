"""Tests for unigram encoding: parity with a reference Viterbi search and SentencePiece, and lossless round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import pieces, queries, unigram
from millrace.llm.double_array import DoubleArray
from millrace.llm.unigram import FALLBACK_PENALTY, UnigramModel
from millrace.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    collect_ordered,
    generate_prose,
    make_documents_from_texts,
)
from tests.support import values

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def model(spark) -> UnigramModel:
    return pieces.load_model(spark)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)


def reference_encode(text: str, scores: dict[str, int]) -> list[int]:
    """Encode text with a character-level Viterbi search. Byte pieces use IDs 0-255; other pieces start at 256."""
    vocabulary = {
        piece.replace("▁", " "): (256 + i, score)
        for i, (piece, score) in enumerate(scores.items())
    }
    text, best_paths = " " * bool(text) + text, [(0, [])]
    for end in range(1, len(text) + 1):
        matches = [
            (start, *vocabulary[text[start:end]])
            for start in range(end)
            if text[start:end] in vocabulary
        ]
        candidates = [
            (best_paths[start][0] + score, [*best_paths[start][1], piece_id])
            for start, piece_id, score in matches
        ]
        fallback = best_paths[-1][0] + min(scores.values()) - FALLBACK_PENALTY, [
            *best_paths[-1][1],
            *text[end - 1].encode(),
        ]
        best_paths.append(
            max([*candidates, fallback], key=lambda candidate: candidate[0])
        )
    return best_paths[-1][1]


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=200), st.binary(max_size=20))
@settings(deadline=None, database=None)
def test_trie_matches_brute_force_search(keys, noise):
    id_by_key = {key: i for i, key in enumerate(keys)}
    data = b"".join(keys) + noise
    matches = DoubleArray.build(id_by_key).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    actual = {
        (start, length, value)
        for length, *columns in matches
        for start, value in zip(*columns)
    }
    spans = (
        (start, length)
        for length in (1, 2, 3)
        for start in range(len(data) - length + 1)
    )
    assert actual == {
        (start, n, id_by_key[data[start : start + n]])
        for start, n in spans
        if data[start : start + n] in id_by_key
    }


@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.integers(-9, -1),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("aab  é▁😀", max_size=25), min_size=1, max_size=4),
    st.sampled_from([0, 2, 99]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_encode_finds_optimal_segmentation_and_round_trips(
    scores, texts, long_chunk_bytes
):
    small_model = UnigramModel([*BYTE_PIECES, *scores], [*[0] * 256, *scores.values()])
    with patch.multiple(unigram, LONG_CHUNK_BYTES=long_chunk_bytes, WINDOW_BYTES=3):
        encoded = small_model.encode(pa.array(texts))
    assert encoded.to_pylist() == [reference_encode(text, scores) for text in texts]
    assert small_model.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_job_matches_sentencepiece_unigram_encoding(
    spark, corpus, sample_texts, model, model_file
):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    proto = model_pb2.ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, model.scores):
        piece.score = score
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )
    rows = queries.piece_encodings(spark, corpus).collect()
    expected = {doc_id: processor.encode(text) for doc_id, text in sample_texts.items()}
    assert len(rows) == len(expected)
    assert sum(row.token_ids == expected[row.doc_id] for row in rows) > 0.9 * len(rows)
    for row in rows:
        # SentencePiece sums scores in single precision, so rounding can make it miss the optimal path on long texts.
        assert (
            -1e-6
            < model.scores[row.token_ids].sum()
            - model.scores[expected[row.doc_id]].sum()
            < 0.02
        )
        assert processor.decode(row.token_ids) == sample_texts[row.doc_id]
        assert (row.round_trip, row.n_tokens) == (True, len(row.token_ids))
        assert row.n_byte_tokens == sum(processor.is_byte(row.token_ids))


def test_edge_case_texts_round_trip(spark, model):
    texts = [
        None,
        "",
        " ",
        "  a  b ",
        "▁x▁ ▁",
        "<s><0x41></s>",
        "\0\r\n\t",
        "𝔘😀漢",
        "ab" * 500_000,
    ]
    texts.append(generate_prose(random.Random(0), 400_000))
    encoded_df = pieces.encode(make_documents_from_texts(spark, *texts), model).drop(
        "text"
    )
    assert collect_ordered(pieces.decode(encoded_df, model), "text") == [
        text or "" for text in texts
    ]


def test_invalid_token_ids_decode_to_replacement_characters(spark, model_file):
    token_id_lists = [None, [], [1, 2], [None, -5, 10**6], [3 + 0xC3]]
    encoded_df = create_local_df(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = pieces.decode(encoded_df, pieces.load_model(spark, str(model_file)))
    assert collect_ordered(decoded_df, "text") == ["", "", "", "�" * 3, "�"]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, model):
    documents_df = make_documents_df(
        spark, [(1, "the"), (1, "the"), (None, None)]
    ).withColumn("n_tokens", F.lit("own"))
    assert values(pieces.encode(documents_df, model), "doc_id", "n_tokens") == [
        (None, 0),
        (1, 1),
        (1, 1),
    ]
    assert (
        pieces.decode(
            pieces.encode(make_documents_from_texts(spark), model), model
        ).collect()
        == []
    )
