"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

JOBS_PER_BLOCK = 12

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load generates code for dozens of tables, far more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default configuration, overridden by ``conf``."""
    builder = SparkSession.builder.appName("strongroom")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def concurrent_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` function that runs jobs in a thread pool.

    This lets small jobs use the capacity that large jobs leave idle. Jobs inherit the caller's job group
    and scheduler pool. The context manager waits for all jobs on exit, even after a failure, so no writes
    continue in the background.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(JOBS_PER_BLOCK) as pool:

        def submit(func: Callable, *args) -> Future:
            future = pool.submit(inheritable_thread_target(spark)(func), *args)
            futures.append(future)
            return future

        yield submit
    for future in futures:
        future.result()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to every item concurrently and return the results in input order."""
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with concurrent_jobs(spark) as submit:
        futures = [submit(func, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
