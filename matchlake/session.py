"""Spark sessions and the settings that the library relies on."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

LIBRARY_DEFAULTS = {
    # An object with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small dataset can still write thousands of partitions, so keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Snapshot files are a few kilobytes each, so let one task open hundreds of them.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike legacy INT96, this type has statistics, so date filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

NEW_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches, leagues and iterations reuse more plans than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

CONCURRENT_JOBS = "spark.matchlake.concurrentJobs"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to that of the submitting environment."""
    builder = SparkSession.builder.appName("matchlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**NEW_SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = LIBRARY_DEFAULTS
) -> None:
    """Apply default settings to a session without overriding values that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions.

    Passing it explicitly to ``repartition`` prevents AQE from coalescing partitions that are
    small now but will grow, or whose rows are expensive to process.
    """
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A lock serializes these blocks across threads."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def using_shuffle_partitions(
    spark: SparkSession, count: int
) -> AbstractContextManager[None]:
    """Temporarily override the number of shuffle partitions. Intended for short blocks."""
    return using_settings(spark, {_SHUFFLE_PARTITIONS: str(count)})


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool and return results in input order.

    Short iterative jobs, such as model fits, leave a cluster mostly idle when run sequentially.
    The ``CONCURRENT_JOBS`` setting controls the pool size, which defaults to one thread per core,
    clamped between 8 and 64.
    """
    default_workers = min(max(spark.sparkContext.defaultParallelism, 8), 64)
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENT_JOBS, str(default_workers)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
