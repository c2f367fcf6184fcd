"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from millrace.llm import pieces
from millrace.operators.frames import create_local_df
from tests.llm.support import generate_prose
from tests.support import values

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, fingerprint int, n_hit int"
CLEAN, COPIED, QUOTING, LEAKING, QUESTION, RANTING = (
    generate_prose(random.Random(seed), 2000) for seed in range(6)
)


def make_corpus_df(spark, rows):
    return create_local_df(
        spark,
        [
            (doc_id, text, None, "web", len(text or ""), "own", 1, 2)
            for doc_id, text in rows
        ],
        SCHEMA,
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = create_local_df(
        spark, [(1, QUESTION[:120])], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    # The password and insults are synthetic test data.
    rows = [
        (1, CLEAN),
        (1, CLEAN),
        (2, COPIED.upper()),
        (3, COPIED),
        (4, f"{COPIED} Thanks."),
        (5, None),
        (6, ""),
    ]
    rows += [
        (7, f"{QUOTING} {QUESTION[:120]}"),
        (8, f"{LEAKING} password: made-up-for-a-test"),
    ]
    rows += [(9, f"{RANTING} Stupid, pathetic, worthless clown, you idiot.")]
    make_corpus_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result = pieces.decode(corpus_pipeline.run(spark, folder), pieces.load_model(spark))
    expected = [(1, CLEAN), (3, COPIED), (8, f"{LEAKING} password: [REDACTED]")]
    assert values(result, "doc_id", "text", "n_chars", "kept") == [
        (*row, len(row[1]), "own") for row in expected
    ]


@pytest.mark.parametrize(
    ("number", "staying"), list(enumerate([[3, 3], [2, 3], *[[None, 2, 3, 3]] * 3]))
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, number, staying
):
    _, stage = corpus_pipeline.STAGES[number]
    documents = make_corpus_df(spark, [(None, None), (2, ""), (3, CLEAN), (3, CLEAN)])
    result = stage(spark, documents, folder)
    assert values(result, "doc_id", "kept", "fingerprint", "n_hit") == [
        (doc_id, "own", 1, 2) for doc_id in staying
    ]
    assert result.dtypes == documents.dtypes or stage is corpus_pipeline.encode_pieces
    assert stage(spark, make_corpus_df(spark, []), folder).collect() == []
