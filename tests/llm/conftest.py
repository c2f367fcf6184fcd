"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_root: Path) -> str:
    """Return the path to the smallest sample corpus."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(corpus: str) -> dict[int, str]:
    """Return the sample corpus texts keyed by document ID."""
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
