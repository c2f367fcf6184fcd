"""Preprocess and tokenize the documents in a corpus directory for training.

Each stage processes the full output of the previous one, and all stages but the last preserve the input columns.
Edge cases: the first stage drops null and empty texts, and the second deduplicates repeated rows. Nulls in other
columns pass through, as do columns named like the operators' internal columns. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import pieces, quality, secret_scan, simhash
from millrace.llm.batches import stored
from millrace.llm.decontamination import Benchmark
from millrace.llm.queries import read_corpus_table
from millrace.llm.secret_examples import generate_synthetic_findings


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default quality policy to drop low-quality and abusive documents, including null and empty texts."""
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the corpus's benchmark table. Texts without words are kept."""
    return Benchmark(read_corpus_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present. Null texts stay null."""
    redacted = secret_scan.redact_secrets(
        docs, secret_scan.train_model(generate_synthetic_findings(spark))
    )
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with SentencePiece token ids, verified by round-trip decoding. Null texts have no ids."""
    return pieces.encode(docs, pieces.load_model(spark)).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each result is written to the shared checkpoint directory and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
