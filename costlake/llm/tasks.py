"""Helpers for operators that run NumPy or Arrow code inside Spark tasks."""

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHUNK_BYTES = 2**21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _PickleWithCode:
    """Wrapper that unpickles to its value, even in a process that cannot import the value's class."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size once per Python worker. Any state it caches persists across tasks."""
    return spark.sparkContext.broadcast(_PickleWithCode(value))


def with_arrow_batch_limit(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to ``CHUNK_BYTES``, unless a limit is already configured.

    Each batch has several off-heap copies across the JVM and Python. The setting does not affect results.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)
    return df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split a sequence into ranges whose ``sizes`` sum to less than ``limit``, excluding each range's last element."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)]) if len(sizes) else ()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices of about ``CHUNK_BYTES`` of text to bound memory usage. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, CHUNK_BYTES):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow would otherwise hold on to its peak allocation indefinitely.
        pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans two batches."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = rows[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield rows.slice(0, last_group_start)
        pending = rows.slice(last_group_start)
    if pending is not None:
        yield pending


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
