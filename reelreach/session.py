"""Spark session configuration and helpers for submitting concurrent jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
_SETTINGS_LOCK = threading.RLock()
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Reference count of active `narrow_rows` contexts per session, across all threads.
_NARROW_BLOCKS: Counter[SparkSession] = Counter()
_NARROW_LOCK = threading.Lock()

# Split skewed joins even if the next aggregation then needs an extra shuffle of partially aggregated data.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
# Performance tuning only; job results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    **SKEW_SETTINGS,
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # These tables compress well, so on-disk size alone would make large ones look small enough to broadcast.
    "spark.sql.sources.fileCompressionFactor": "4",
}
_START_UP_SETTINGS = {
    # A campaign run has more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "reelreach",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, unless overridden by ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_START_UP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def enable_skew_join(spark: SparkSession) -> None:
    """Apply `SKEW_SETTINGS` to an existing session without overriding explicitly configured values."""
    _apply_default_settings(spark, SKEW_SETTINGS)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session."""
    with _SETTINGS_LOCK:
        applied_keys = _apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only while any such context is active, unless a byte limit is configured.

    Spark otherwise measures the batch size after every row, which dominates processing time for narrow rows.
    """
    with _NARROW_LOCK:
        overridden = spark in _NARROW_BLOCKS or _apply_default_settings(
            spark, {_BATCH_BYTES_KEY: str(2**31 - 1)}
        )
        if overridden:
            _NARROW_BLOCKS[spark] += 1
    try:
        yield
    finally:
        if overridden:
            with _NARROW_LOCK:
                _NARROW_BLOCKS[spark] -= 1
                if not _NARROW_BLOCKS[spark]:
                    del _NARROW_BLOCKS[spark]
                    spark.conf.unset(_BATCH_BYTES_KEY)


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable[..., T], *args: object
) -> Future[T]:
    """Submit ``func`` to the thread pool, inheriting the caller's job group, tags and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [
            future.result()
            for future in [submit(pool, spark, action) for action in actions]
        ]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for compute-heavy steps whose small input AQE would over-coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
