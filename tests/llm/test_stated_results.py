"""Tests that corpus jobs match their reference SQL on the sample corpus and an edge-case corpus."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.llm import queries, sql
from tests.llm.support import generate_prose
from tests.support import assert_same_table, database

REFERENCE_SQL = {
    queries.repeat_removal: sql.REPEAT_REMOVAL,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
    queries.archive_round_trip: sql.ARCHIVE_ROUND_TRIP,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    text_a, text_b = (generate_prose(random.Random(seed), 40) for seed in range(2))
    ids = [None, 1, 2, 3, 3, 3, 4, 5, -6]
    texts = [
        text_a,
        None,
        "",
        text_a,
        text_a,
        text_b,
        f"{text_b} É! {text_a[:99]}",
        "Short, item",
        text_a[150:].upper(),
    ]
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {"page_id": ids, "url": ["u"] * len(ids), "html": texts},
        "benchmark": {
            "item_id": [9, 10, 10, None, 11, 12],
            "text": [text_a, text_a[:200], text_b, "short item", None, "?"],
        },
    }
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("data", ["corpus", "odd_corpus"])
@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(request, spark, job, data):
    corpus_dir = request.getfixturevalue(data)
    with database(Path(corpus_dir)) as db:
        assert_same_table(
            job(spark, corpus_dir).toArrow(),
            db.sql(REFERENCE_SQL[job]).to_arrow_table(),
        )
