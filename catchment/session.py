"""Spark session setup and helpers for running independent jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SMALL_TASK_BYTES = 16 << 20

# Performance tuning only: results are the same without these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_task_size_lock = threading.Lock()
_active_override_counts: Counter[SparkSession] = Counter()
_original_task_bytes: dict[SparkSession, str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Leave ``master`` unset under ``spark-submit``, which supplies its own.
    """
    builder = SparkSession.builder.appName("catchment")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so small tables don't queue behind large ones.

    Results are returned in the order of ``items``. If a job fails, its error is raised only after
    the other jobs finish, so the caller can clean up with no writes in progress.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the AQE advisory partition size at ``SMALL_TASK_BYTES``.

    AQE measures compressed shuffle bytes, so a normal-sized partition of highly compressible rows
    can't be sorted in memory. The original setting is restored when the last active context exits.
    """
    with _task_size_lock:
        if not _active_override_counts[spark]:
            original_size = _original_task_bytes[spark] = spark.conf.get(
                TASK_BYTES_SETTING, None
            )
            if (
                original_size is None
                or _parse_byte_size(original_size) > SMALL_TASK_BYTES
            ):
                spark.conf.set(TASK_BYTES_SETTING, str(SMALL_TASK_BYTES))
        _active_override_counts[spark] += 1
    try:
        yield
    finally:
        with _task_size_lock:
            _active_override_counts[spark] -= 1
            if not _active_override_counts[spark]:
                del _active_override_counts[spark]
                if (original_size := _original_task_bytes.pop(spark)) is None:
                    spark.conf.unset(TASK_BYTES_SETTING)
                else:
                    spark.conf.set(TASK_BYTES_SETTING, original_size)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string such as ``64MB``, ``8m`` or ``1024`` to bytes."""
    normalized = size.strip().lower().removesuffix("b")
    return int(normalized.rstrip("kmgtp")) << 10 * ("kmgtp".find(normalized[-1]) + 1)
