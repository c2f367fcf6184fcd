"""Predefined jobs that run on a corpus directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``), ``pages.parquet`` (``page_id``, ``url``, ``html``)
and ``benchmark.parquet`` (``item_id``, ``text``). Each job applies one operator to a full table with default
parameters, and reports digests in place of large outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    archive_reader,
    archive_writer,
    html_text,
    licenses,
    pieces,
    pseudo_likelihood,
    quality,
    repeats,
    secret_scan,
    simhash,
)
from millrace.llm.batches import stored, encode_utf8
from millrace.llm.decontamination import Benchmark
from millrace.llm.secret_candidates import HIGH_CONFIDENCE_KINDS
from millrace.llm.secret_examples import generate_synthetic_findings
from millrace.session import new_scratch_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:stop``, with counts and a digest of high-confidence matches."""
    model = secret_scan.train_model(generate_synthetic_findings(spark))

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("reported", lambda span: span.kind.isin(*kinds))

    findings = secret_scan.find_secrets(
        read_corpus_table(spark, folder, "documents"), model
    )
    return findings.withColumn(
        "reported", secret_scan.get_reported_spans(F.col("secrets"))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        F.sha2(
            secret_scan.format_spans(filter_spans_by_kind(*HIGH_CONFIDENCE_KINDS)), 256
        ).alias("base_sha256"),
        secret_scan.format_spans(F.col("reported")).alias("spans"),
        F.round(F.array_max("secrets.probability"), 4).alias("max_probability"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = html_text.extract_main_text(read_corpus_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality rule results and its outcome under each policy.

    ``kept`` reflects the default policy, which rejects low-quality and abusive text.
    """
    rule_results = quality.build_rule_results(
        read_corpus_table(spark, folder, "documents"),
        new_scratch_path(spark, "quality-ledger"),
    )
    return quality.apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE.keeps(F.col("failure_bits"))).alias("base_failed"),
        *("kept", "policy_version", "failure_bits", "failed_rules"),
        quality.STANDARD.keeps(F.col("failure_bits")).alias("kept_if_standard"),
        quality.STRICT.keeps(F.col("failure_bits")).alias("kept_if_strict"),
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """For each policy and rule, count the documents gained by dropping the rule or lost by enforcing it."""
    documents = read_corpus_table(spark, folder, "documents")
    return quality.compute_rule_ablations(
        quality.build_rule_results(documents, new_scratch_path(spark, "quality-ledger"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by pseudo-likelihood, using a model trained on the full corpus."""
    documents = read_corpus_table(spark, folder, "documents")
    scored = pseudo_likelihood.score_documents(
        documents, pseudo_likelihood.train_model(documents)
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_rare_tokens",
        "pseudo_log_likelihood",
        "pseudo_perplexity",
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining bytes."""
    n_bytes = F.octet_length(encode_utf8("text")).cast("long")
    return repeats.remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a digest of the matching item ids."""
    overlaps = Benchmark(read_corpus_table(spark, folder, "benchmark")).find(
        read_corpus_table(spark, folder, "documents")
    )
    return overlaps.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's subword token ids and whether they decode back to the original text."""
    encoded = pieces.encode(
        read_corpus_table(spark, folder, "documents"), pieces.load_model(spark)
    )
    return encoded.select(
        "doc_id", "n_tokens", "n_byte_tokens", "round_trip", "token_ids"
    )


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license families declared in each document."""
    model = licenses.train_model(licenses.build_synthetic_paragraphs(spark))
    return licenses.scan_licenses(
        read_corpus_table(spark, folder, "documents"), model
    ).select(
        *("doc_id", "license", "license_probability"),
        F.array_join("licenses", ",").alias("licenses"),
        F.size("notices").cast("long").alias("n_predicted"),
        F.size(F.filter("notices", lambda notice: notice.confirmed))
        .cast("long")
        .alias("n_confirmed"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back and return each record's metadata."""
    archives = archive_writer.write_archives(
        read_corpus_table(spark, folder, "pages"), new_scratch_path(spark, "archives")
    )
    records = stored(
        archive_reader.read_records(archive_reader.read_index(archives)).drop(
            "payload"
        ),
        "records",
    )
    resolved = archive_reader.resolve_revisits(records)
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


JOBS = (
    simhash_groups,
    secret_findings,
    main_texts,
    quality_verdicts,
    quality_rule_ablations,
    language_model_scores,
    repeat_removal,
    benchmark_overlap,
    piece_encodings,
    declared_licenses,
    archive_round_trip,
)
