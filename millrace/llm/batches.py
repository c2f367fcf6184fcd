"""Helpers for applying NumPy or Python functions to Spark text columns in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.session import default_settings, materialize, new_scratch_path

SLICE_BYTES = 1 << 20


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
    _, offset_buffer, data = texts.buffers()
    dtype = (
        np.int64 if texts.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(
        offset_buffer, dtype, len(texts) + 1, texts.offset * dtype().itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets starting at zero."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def word_ngrams(words: list[bytes], n: int) -> Iterator[bytes]:
    """Return space-joined word n-grams. Fewer than ``n`` words give one shorter n-gram; empty input gives none."""
    return map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(min(n, len(words))))),
    )


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into slices of about ``slice_bytes`` to keep working memory independent of Spark's batch size."""
    return (texts[rows] for rows in slices(flatten_bytes(texts)[1], slice_bytes))


def map_batches(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to size-limited Arrow arrays of the UTF-8 encoded ``text`` column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, text_slices(texts, slice_bytes))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(encode_utf8(text))


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], list], return_type: str
) -> Column:
    """Like :func:`map_batches`, but ``func`` takes a list of texts and returns a list of Python values."""
    arrow_type = arrow_type_of(return_type)
    return map_batches(
        text, lambda texts: pa.array(func(texts.to_pylist()), arrow_type), return_type
    )


def arrow_type_of(ddl: str) -> pa.DataType:
    """Convert a Spark SQL DDL type string to an Arrow type."""
    return to_arrow_type(DataType.fromDDL(ddl))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns with the same names."""
    name = temp_column_name()
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return materialize(df, new_scratch_path(spark, label))


def sum_counts(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``count_batch(batch)``, a vector of ``size`` integers, element-wise over all batches of ``df``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_batch, batches), np.zeros(size, np.int64))
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "n": counts[slots]})

    sums = (
        df.mapInArrow(count_partition, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return totals
