"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

A window network (:mod:`millrace.llm.window_network`) predicts each token from its left and right context, and a
document's score is the sum of those log probabilities. Tokens are runs of alphanumeric or punctuation characters, with
ASCII letters lowercased. For a rare token, the network predicts a class (:mod:`millrace.llm.lexicon`), and the token's
probability within that class comes from a join with the token counts, which stay in Spark. Only tokens unseen in
training fall back to a byte-level model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    binary_array,
    offsets_from_sizes,
    flatten_bytes,
    map_batches,
    stored,
    sum_counts,
    text_slices,
    temp_column_name,
    encode_utf8,
)
from millrace.llm.learning import Adam
from millrace.llm.lexicon import HASH_BUCKETS, Lexicon, hash_buckets
from millrace.llm.window_network import WindowNetwork

# Number of tokens with a dedicated network output. All others are predicted from their class and token count.
VOCABULARY_SIZE = 4096
BATCH_TOKENS = 4096
# Document hash buckets and learning rate for each training phase. Weights are averaged after every phase. Early
# phases are short because that is when the per-partition replicas diverge fastest.
PHASES = ((range(0, 1), 0.02), (range(1, 6), 0.01), (range(6, 16), 0.004))
WEIGHTS_PER_ROW = 512
BYTES_COUNTED_AT_ONCE = 1 << 22
# Rare tokens are deduplicated within each batch ("lot") of this size to keep the join small and avoid hot keys.
LOT_BYTES = 1 << 24

_PREDICTION = """struct<n_tokens: long, n_rare_tokens: long, score: double, row_in_lot: long,
    rare_numbers: array<int>, first_new_number: int, new_tokens: array<binary>>"""
_END_OF_TOKEN = 256
# 0 for whitespace and control characters, 1 for alphanumeric and non-ASCII bytes, 2 for punctuation.
_BYTE_KINDS = bytes(
    0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A masked language model with class-based prediction of rare tokens and a byte-level fallback.

    ``counts`` is a materialized table of every ``token`` in the corpus and its occurrence count ``n``.
    ``spelling`` holds the log probabilities of each byte value and of the end-of-token marker.
    """

    counts: DataFrame
    lexicon: Lexicon
    spelling: np.ndarray
    network: WindowNetwork

    @property
    def vocabulary(self) -> pa.Array:
        """Tokens with a dedicated network output. Output ``n + 1`` corresponds to ``vocabulary[n]``."""
        return self.lexicon.vocabulary


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the tokens in ``texts`` and the offsets that delimit each text's tokens."""
    data, offsets = flatten_bytes(texts)
    lowered = data.tobytes().lower()
    kinds = np.frombuffer(lowered.translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.ones(len(kinds) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(kinds[boundaries[:-1]])
    token_bytes = np.frombuffer(lowered.translate(None, bytes(range(33))), np.uint8)
    return binary_array(
        token_bytes, offsets_from_sizes(np.diff(boundaries)[token_runs])
    ), np.searchsorted(boundaries[token_runs], offsets)


def train_model(
    documents: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    epochs: int = 1,
    batch_tokens: int = BATCH_TOKENS,
    *,
    text_column: str = "text",
) -> LanguageModel:
    """Count the tokens in ``documents``, then train on the full corpus for ``epochs`` epochs.

    In each phase, every partition trains its own replica of the network, and Spark averages the replicas weighted by
    the number of tokens seen. The weights therefore depend slightly on the partitioning. Frequency ties in the
    vocabulary are broken by byte order, and duplicate rows are counted each time they occur. Empty input yields a
    model that uses only the byte-level fallback.
    """
    texts = documents.select(encode_utf8(text_column).alias("text"))
    model = _build_unigram_model(texts, vocabulary_size)
    bucket = F.pmod(F.xxhash64("text"), PHASES[-1][0].stop)
    for buckets, learning_rate in PHASES * epochs:
        phase_texts = texts.filter(bucket.between(buckets[0], buckets[-1]))
        model = replace(
            model,
            network=_train_and_average(phase_texts, model, learning_rate, batch_tokens),
        )
    return model


def score_documents(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``n_rare_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` columns.

    Lower perplexity means a more typical document. Rare tokens are those predicted through a class. Null or blank text
    has no tokens, a log likelihood of 0 and a null perplexity. Duplicate rows are preserved, and existing columns with
    the output names are overwritten. Rows are eagerly written to the shared checkpoint directory so that their
    generated ids stay stable during the token lookup.
    """
    row_id_column = temp_column_name()
    prediction_column = temp_column_name()
    weight_column = temp_column_name()
    prediction_expr = map_batches(
        text_column,
        partial(_predict_batch, model.lexicon, model.network),
        _PREDICTION,
        LOT_BYTES,
    )
    predictions = stored(
        documents.withColumns(
            {
                prediction_column: prediction_expr,
                row_id_column: F.monotonically_increasing_id(),
            }
        ),
        "predictions",
    )
    weights = _rare_token_weights(
        predictions.select(F.col(row_id_column).alias("row"), f"{prediction_column}.*"),
        model,
    ).toDF(row_id_column, weight_column)
    output_columns = {
        name: F.col(prediction_column)[name] for name in ("n_tokens", "n_rare_tokens")
    }
    output_columns["pseudo_log_likelihood"] = F.col(prediction_column)[
        "score"
    ] + F.coalesce(weight_column, F.lit(0.0))
    scored = (
        predictions.join(weights, row_id_column, "left")
        .withColumns(output_columns)
        .drop(row_id_column, prediction_column, weight_column)
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("pseudo_log_likelihood", "n_tokens"))
    )


def _predict_batch(
    lexicon: Lexicon, network: WindowNetwork, texts: pa.Array
) -> pa.Array:
    """Score ``texts`` and dictionary-encode their rare tokens, emitting each entry with the first text that uses it."""
    *text_stats, rare_tokens = zip(
        *(_predict(lexicon, network, chunk) for chunk in text_slices(texts))
    )
    n_tokens, n_rare_tokens, scores = map(np.concatenate, text_stats)
    encoded = pa.concat_arrays(rare_tokens).dictionary_encode()
    offsets = offsets_from_sizes(n_rare_tokens)
    dictionary_offsets = np.maximum.accumulate(
        np.insert(encoded.indices.to_numpy() + 1, 0, 0)
    )[offsets]
    fields = {
        "n_tokens": n_tokens,
        "n_rare_tokens": n_rare_tokens,
        "score": scores,
        "row_in_lot": np.arange(len(texts)),
        "rare_numbers": pa.ListArray.from_arrays(offsets, encoded.indices),
        "first_new_number": dictionary_offsets[:-1],
        "new_tokens": pa.ListArray.from_arrays(dictionary_offsets, encoded.dictionary),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _predict(
    lexicon: Lexicon, network: WindowNetwork, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return per-text token counts, rare token counts and scores, plus a flat array of the rare tokens.

    The scores assume that every rare token has a corpus count of 1.
    """
    tokens, offsets = tokenize(texts)
    inputs, targets, is_rare = lexicon.encode(tokens)
    scores = -np.log(lexicon.totals).take(targets) * is_rare
    for positions, contexts in network.batches(inputs, targets, offsets, BATCH_TOKENS):
        scores[positions] += network.log_probabilities(contexts, targets[positions])
    n_tokens = np.diff(offsets)
    return (
        n_tokens,
        np.diff(offsets_from_sizes(is_rare)[offsets]),
        _segment_sums(scores, n_tokens),
        tokens.filter(is_rare),
    )


def _rare_token_weights(predictions: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum the log counts of the rare tokens in each row that has any. Unseen tokens add their byte-level score."""
    byte_log_probs = model.spelling

    def sum_batch_weights(rows: pa.Table, token_counts: pa.Table) -> pa.Table:
        weights = np.log(token_counts["n"].fill_null(1).to_numpy())
        if token_counts["n"].null_count:
            data, offsets = flatten_bytes(
                token_counts["unseen"].drop_null().combine_chunks()
            )
            fallback_log_probs = (
                np.add.reduceat(byte_log_probs.take(data), offsets[:-1])
                + byte_log_probs[_END_OF_TOKEN]
            )
            weights[token_counts["n"].is_null().to_numpy()] = fallback_log_probs
        weights_by_id = weights[np.argsort(token_counts["number"].to_numpy())]
        token_ids = pc.list_flatten(rows["rare_numbers"]).to_numpy()
        sizes = rows["n_rare_tokens"].to_numpy()
        return pa.table(
            {
                "row": rows["row"],
                "weight": _segment_sums(weights_by_id.take(token_ids), sizes),
            }
        )

    def select_with_batch_id(*columns: Column | str) -> DataFrame:
        batch_id = (F.col("row") - F.col("row_in_lot")).alias("lot")
        return predictions.filter(F.col("n_rare_tokens") > 0).select(batch_id, *columns)

    rare_tokens = select_with_batch_id(
        "first_new_number", F.posexplode("new_tokens").alias("place", "token")
    )
    token_counts = rare_tokens.join(model.counts, "token", "left").select(
        "lot",
        (F.col("first_new_number") + F.col("place")).alias("number"),
        "n",
        F.when(F.col("n").isNull(), F.col("token")).alias("unseen"),
    )
    rows_by_batch = select_with_batch_id(
        "row", "n_rare_tokens", "rare_numbers"
    ).groupBy("lot")
    return rows_by_batch.cogroup(token_counts.groupBy("lot")).applyInArrow(
        sum_batch_weights, "row long, weight double"
    )


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.repeat(np.arange(len(sizes)), sizes), values, len(sizes)
    ).astype(np.float64)


def _build_unigram_model(texts: DataFrame, vocabulary_size: int) -> LanguageModel:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], BYTES_COUNTED_AT_ONCE):
                yield pa.record_batch(
                    tokenize(chunk)[0].value_counts().flatten(), ["token", "n"]
                )

    counts = (
        texts.mapInArrow(count_tokens, "token binary, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    counts = stored(counts, "token-counts")
    top_tokens = counts.orderBy(F.desc("n"), "token").limit(vocabulary_size).toArrow()
    vocabulary, frequencies = (column.combine_chunks() for column in top_tokens.columns)
    total_counts = sum_counts(
        counts,
        lambda batch: _count_buckets_and_bytes(batch["token"], batch["n"]),
        HASH_BUCKETS + _END_OF_TOKEN + 1,
    )
    bucket_counts, byte_counts = np.split(
        total_counts - _count_buckets_and_bytes(vocabulary, frequencies), [HASH_BUCKETS]
    )
    lexicon = Lexicon.of(vocabulary, frequencies.to_numpy(), bucket_counts)
    network = WindowNetwork.untrained(
        lexicon.totals, extra_inputs=np.count_nonzero(bucket_counts)
    )
    return LanguageModel(
        counts, lexicon, np.log((byte_counts + 1) / (byte_counts + 1).sum()), network
    )


def _count_buckets_and_bytes(tokens: pa.Array, counts: pa.Array) -> np.ndarray:
    """Return the occurrence counts of each hash bucket, each byte value and the end-of-token marker as one vector."""
    data, offsets = flatten_bytes(tokens)
    bucket_counts = np.bincount(hash_buckets(tokens), counts.to_numpy(), HASH_BUCKETS)
    byte_counts = np.bincount(
        data, np.repeat(counts.to_numpy(), np.diff(offsets)), _END_OF_TOKEN
    )
    return np.concatenate(
        (bucket_counts, byte_counts, [counts.to_numpy().sum()])
    ).astype(np.int64)


def _train_and_average(
    texts: DataFrame, model: LanguageModel, learning_rate: float, batch_tokens: int
) -> WindowNetwork:
    lexicon = model.lexicon
    initial_network = model.network

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = initial_network.with_vector(initial_network.vector())
        tokens_seen = 0
        optimizer = Adam(network.weights)
        for chunk in (
            chunk for batch in batches for chunk in text_slices(batch["text"])
        ):
            tokens, offsets = tokenize(chunk)
            inputs, targets, _ = lexicon.encode(tokens)
            for positions, contexts in network.batches(
                inputs, targets, offsets, batch_tokens
            ):
                optimizer.step(
                    network.gradients(contexts, targets[positions]), learning_rate
                )
            tokens_seen += len(tokens)
        if tokens_seen:
            vector = network.vector()
            row_starts = np.arange(0, len(vector), WEIGHTS_PER_ROW)
            rows = pa.ListArray.from_arrays(np.append(row_starts, len(vector)), vector)
            yield pa.record_batch(
                {
                    "first": row_starts,
                    "weights": rows,
                    "seen": np.full(len(row_starts), float(tokens_seen)),
                }
            )

    replicas = texts.mapInArrow(
        train_partition, "first long, weights array<float>, seen double"
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector("weights"), F.col("seen"))
    )
    averaged = (
        replicas.groupBy("first")
        .agg(weighted_mean.alias("weights"))
        .toArrow()
        .sort_by("first")
    )
    return (
        model.network.with_vector(pc.list_flatten(averaged["weights"]).to_numpy())
        if averaged
        else model.network
    )
