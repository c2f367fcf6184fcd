"""Tests for the corpus job CLI."""

from __future__ import annotations

from millrace.llm.__main__ import main


def test_job_writes_one_row_per_document(spark, corpus, sample_texts, tmp_path):
    main(["quality_verdicts", corpus, str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(sample_texts)
