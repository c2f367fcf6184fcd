"""Helpers for building small test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import create_local_df

SYLLABLES = "ba be bi do du fa ge ha ki lo mu na pe ré sa ti ul vo wü ze".split()
FUNCTION_WORDS = "the of and to in is that with".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a realistic proportion of function words."""
    words = []
    for i in range(n_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.4 else synthetic_word
        words.append(word + "." * (i % 12 == 11 or i == n_words - 1))
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def make_documents_from_texts(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return make_documents_df(spark, enumerate(texts))


def collect_ordered(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    """Collect the values of ``column`` in ascending ``sort_key`` order."""
    return [
        row[1]
        for row in sorted(df.select(sort_key, column).collect(), key=lambda row: row[0])
    ]
