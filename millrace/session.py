"""Spark session helpers: scoped settings, scratch directories, caching and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_defaults_lock = threading.Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_lock = threading.RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get the active session or create one with a persistent Hive catalog.

    The master, storage credentials and extra catalogs come from ``spark-submit``,
    ``spark-defaults.conf`` or ``settings``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    if SparkSession.getActiveSession() is None:
        builder = builder.enableHiveSupport()
    return builder.config(map=dict(settings or {})).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that all executors can reach, below ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="millrace-")
    return f"{root.rstrip('/')}/millrace/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to the new directory ``path`` and reading them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so partitions can be recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the user has not already configured.

    Contexts may overlap across threads. Each setting is reference-counted and unset when the last context exits.
    """
    with _defaults_lock:
        applied_keys = [
            key
            for key in settings
            if _default_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _default_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def required_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting required for correctness. A lock serializes these contexts across threads."""
    with _override_lock:
        previous = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` concurrently for all items, so small tables can use capacity left idle by large ones."""
    with in_background(spark, job, items) as futures:
        return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit ``job(item)`` for all items and yield the futures, so the caller can handle each result or error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
