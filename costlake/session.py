"""Spark session configuration and concurrent execution of actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SORTED_SCAN_BYTES = 16 * 2**20

_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# None of these settings affect query results.
SETTINGS = {
    # For ad-hoc SQL and timestamp display; the library's own time arithmetic always uses UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default INT96 encoding, this has statistics that enable row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE switch to a shuffled hash join, avoiding both sorts, when the smaller side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh generates more classes than the default codegen cache holds, and streaming reruns it every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName("costlake").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at ``SORTED_SCAN_BYTES``, for actions that sort within input partitions.

    Snapshots expand to 10-20 times their on-disk size during a sort, so a regular-sized split would spill.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= SORTED_SCAN_BYTES
    ):
        yield
        return
    original_max_bytes = spark.conf.get(_SCAN_BYTES_SETTING)
    spark.conf.set(_SCAN_BYTES_SETTING, SORTED_SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SCAN_BYTES_SETTING, original_max_bytes)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    Waits for all actions to finish before returning their results or raising an exception.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
