"""Encode text as SentencePiece token ids and decode ids back to text."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import offsets_from_sizes, map_batches, expand_struct
from millrace.llm.unigram import UnigramModel

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# Each distinct word is segmented once per slice, so larger slices avoid more repeated work.
SLICE_BYTES = 1 << 21


def load_model(spark: SparkSession, path: str | None = None) -> UnigramModel:
    """Load the pieces and scores from a SentencePiece model file with byte fallback.

    ``path`` is any path that Spark can read; it defaults to ``DEFAULT_MODEL_FILE`` in the local directory given by the
    ``TOKENIZER_DIR`` environment variable. A unigram model's log probabilities are used unchanged. A BPE model stores
    negated merge ranks instead and lists its pieces in rank order, so log probabilities are derived from Zipf's law.
    The ids then use the same vocabulary, but the segmentation may differ from true BPE.
    """
    if path is not None:
        model_bytes = bytes(
            spark.read.format("binaryFile").load(path).first()["content"]
        )
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    elif model_dir := os.environ.get("TOKENIZER_DIR"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=os.path.join(model_dir, DEFAULT_MODEL_FILE)
        )
    else:
        raise ValueError("pass the path of a SentencePiece model or set TOKENIZER_DIR")
    ids = list(range(processor.get_piece_size()))
    scores = np.array(processor.get_score(ids))
    is_special = (
        np.array(processor.is_control(ids))
        | processor.is_unknown(ids)
        | processor.is_unused(ids)
    )
    is_normal = ~(is_special | processor.is_byte(ids))
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, is_normal.sum() + 1)
        scores[is_normal] = np.log(zipf_weights / zipf_weights.sum())
    return UnigramModel(
        processor.id_to_piece(ids), scores, np.flatnonzero(is_special).tolist()
    )


def encode(
    documents: DataFrame, model: UnigramModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip`` (whether the ids decode to the input).

    Null or empty text yields no tokens. Ties between segmentations are broken by the longest final piece.
    Rows are encoded without a shuffle. Existing columns with the same names as the outputs are overwritten.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        id_lists = model.encode(texts)
        offsets = id_lists.offsets.to_numpy()
        cumulative_byte_tokens = offsets_from_sizes(
            np.isin(id_lists.values.to_numpy(), model.byte_ids)
        )
        fields = {
            "token_ids": id_lists,
            "n_tokens": np.diff(offsets).astype(np.int64),
            "n_byte_tokens": np.diff(cumulative_byte_tokens[offsets]),
            "round_trip": pc.equal(model.decode(id_lists), texts),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return_type = "struct<token_ids: array<int>, n_tokens: long, n_byte_tokens: long, round_trip: boolean>"
    return expand_struct(
        documents, map_batches(text_column, encode_batch, return_type, SLICE_BYTES)
    )


def decode(
    df: DataFrame,
    model: UnigramModel,
    *,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each list of token ids into ``text_column``.

    A null or empty list yields an empty string. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    decoded_bytes = F.arrow_udf(decode_batch, "binary")(
        F.col(ids_column).cast("array<long>")
    )
    return df.withColumn(text_column, F.make_valid_utf8(decoded_bytes.cast("string")))
