"""Skewed key detection and skew-aware joins that avoid straggler tasks."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from costlake.llm.key_filter import KeyBloomFilter
from costlake.operators.relational import null_safe_join
from costlake.sources.folders import HIGH_COMPRESSION_CODEC, materialize

SKEW_THRESHOLD_SETTING = "spark.costlake.crowdedRows"
DEFAULT_SKEW_THRESHOLD = 50_000
MAX_SKEWED_KEYS = 10_000
TASK_ROWS_SETTING = "spark.costlake.taskRows"
DEFAULT_TASK_ROWS = 500_000

_NUM_SALT_BUCKETS = 1_024
_FILTER_BYTES = 32 * 2**20
# Broadcast row limit, as a multiple of rows per task: a broadcast holds each row once, a task's sorts at least twice.
_BROADCAST_TASKS = 2


class SkewStats(NamedTuple):
    """A table's row count (0 if too small to be skewed) and the predicate that matches its skewed keys."""

    rows: int
    is_crowded: Column | None


def detect_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], weight: str | None = None
) -> Column | None:
    """Return a predicate that matches skewed keys, or None if there are none.

    A key is skewed if its row count exceeds both ``spark.costlake.crowdedRows`` and ``1 / MAX_SKEWED_KEYS`` of the
    total, which caps the number of skewed keys. ``weight`` names a column of counts to sum instead of counting rows.
    """
    return compute_skew_stats(df, key_cols, weight).is_crowded


def compute_skew_stats(
    df: DataFrame, key_cols: Sequence[str], weight: str | None = None
) -> SkewStats:
    """Count rows and detect skewed keys in a single pass. See ``detect_skewed_keys`` for the criteria."""
    skew_threshold = int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD))
    )
    count_expr = F.sum(weight or lit(1)).alias("size")
    # The rollup adds a grand total row, which has the largest count.
    key_counts = (
        df.withColumn("_hash", xxhash64(*key_cols)).rollup("_hash").agg(count_expr)
    )
    top_counts = (
        key_counts.filter(col("size") > skew_threshold)
        .orderBy(desc("size"))
        .take(MAX_SKEWED_KEYS)
    )
    total = max((count for _, count in top_counts), default=0)
    skewed_hashes = [
        key_hash
        for key_hash, count in top_counts
        if key_hash is not None and count > total / MAX_SKEWED_KEYS
    ]
    return SkewStats(
        total, xxhash64(*key_cols).isin(skewed_hashes) if skewed_hashes else None
    )


def repartition_by_key(df: DataFrame, row_count: int, *key_cols: str) -> DataFrame:
    """Repartition about ``row_count`` rows by an unskewed key, targeting at most ``spark.costlake.taskRows`` per task.

    Spark sizes partitions by compressed bytes, but rows with long repeated names take ten times that space in a sort.
    """
    num_tasks = _compute_task_count(df, row_count)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(math.ceil(num_tasks / num_cores) * num_cores, *key_cols)
        if num_tasks > 1
        else df.repartition(*key_cols)
    )


def sort_globally(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort globally into range partitions of about ``spark.costlake.taskRows`` rows.

    The input is materialized first, since counting it and sampling the range boundaries would each recompute it.
    """
    materialized = materialize(df, HIGH_COMPRESSION_CODEC)
    num_tasks = _compute_task_count(materialized, materialized.count())
    return (
        materialized.repartitionByRange(num_tasks, *order_cols).sortWithinPartitions(
            *order_cols
        )
        if num_tasks > 1
        else materialized.sort(*order_cols)
    )


def skew_aware_aggregate(
    df: DataFrame, key_cols: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an ``aggregate`` that groups by a superset of ``key_cols`` and barely reduces the row count.

    Rows of an unskewed key stay co-located, so they compress well and later aggregations on that key can reduce them
    before any shuffle. Rows of a skewed key are distributed by the full grouping key.
    """
    if _is_within_broadcast_threshold(df):
        return aggregate(df)
    row_count, is_skewed = compute_skew_stats(df, key_cols)
    if is_skewed is None:
        return aggregate(repartition_by_key(df, row_count, *key_cols))
    return aggregate(
        repartition_by_key(df.filter(~is_skewed), row_count, *key_cols)
    ).unionByName(aggregate(df.filter(is_skewed)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one row per key, using null-safe equality.

    A lookup table within both the byte and row limits for a broadcast needs no shuffle. Otherwise, ``df`` is first
    scanned for skewed keys; their rows are salted, and the matching lookup rows are replicated for every salt value.
    """
    if _is_broadcastable(lookup_df):
        return null_safe_join(df, lookup_df, key_cols, how)
    if _is_within_broadcast_threshold(lookup_df):
        lookup_df = lookup_df.hint("merge")
    row_count, is_skewed = compute_skew_stats(df, key_cols)
    if is_skewed is None:
        return _bounded_join(df, row_count, lookup_df, key_cols, how)
    # Salting by position distributes even identical rows. The sort keeps the salts deterministic across task retries.
    sorted_skewed = df.filter(is_skewed).sortWithinPartitions(xxhash64(*df.columns))
    salted_skewed = sorted_skewed.withColumn(
        "_salt", (monotonically_increasing_id() % _NUM_SALT_BUCKETS).cast("int")
    )
    salted = (
        df.filter(~is_skewed).withColumn("_salt", lit(0)).unionByName(salted_skewed)
    )
    replicated = lookup_df.withColumn(
        "_salt",
        explode(sequence(lit(0), when(is_skewed, _NUM_SALT_BUCKETS - 1).otherwise(0))),
    )
    return _bounded_join(salted, row_count, replicated, [*key_cols, "_salt"], how).drop(
        "_salt"
    )


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``inner`` ``lookup_join`` against a materialized table that few input rows match.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the rows that
    pass the filter are shuffled.
    """
    if _is_broadcastable(lookup_df):
        return null_safe_join(df, lookup_df, key_cols, how)
    candidates, unmatched = KeyBloomFilter(lookup_df, key_cols, _FILTER_BYTES).split(df)
    joined = lookup_join(materialize(candidates), lookup_df, key_cols, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def split_by_key_filter(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows that may match a materialized table and rows that definitely do not.

    If ``df`` is small enough to broadcast, a Bloom filter is not worth building and every row is a candidate match.
    """
    if _is_within_broadcast_threshold(df):
        return df, df.limit(0)
    return KeyBloomFilter(lookup_df, key_cols, _FILTER_BYTES).split(df)


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], ts_col: str = "usage_ts"
) -> DataFrame:
    """Return the rows with the latest timestamp for each key, including ties.

    If the latest timestamps are too many to broadcast, a Bloom filter of them is broadcast instead. It has no false
    negatives, so a window over the key removes the few false positives in one shuffle. Only skewed keys are joined
    to their latest timestamps instead of using the window.
    """
    latest = materialize(df.groupBy(*key_cols).agg(F.max(ts_col).alias(ts_col)))
    join_cols = [*key_cols, ts_col]
    if _is_broadcastable(latest):
        return null_safe_join(df, latest, join_cols)
    candidates = materialize(
        KeyBloomFilter(latest, join_cols, _FILTER_BYTES).split(df)[0],
        HIGH_COMPRESSION_CODEC,
    )
    row_count, is_skewed = compute_skew_stats(candidates, key_cols)
    unskewed = candidates if is_skewed is None else candidates.filter(~is_skewed)
    is_latest = col(ts_col).eqNullSafe(
        F.max(ts_col).over(Window.partitionBy(*key_cols))
    )
    latest_unskewed = (
        repartition_by_key(unskewed, row_count, *key_cols)
        .withColumn("_is_latest", is_latest)
        .filter("_is_latest")
        .drop("_is_latest")
    )
    if is_skewed is None:
        return latest_unskewed
    return latest_unskewed.unionByName(
        null_safe_join(
            candidates.filter(is_skewed), broadcast(latest.filter(is_skewed)), join_cols
        )
    )


def _get_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _compute_task_count(df: DataFrame, row_count: int) -> int:
    return math.ceil(row_count / _get_rows_per_task(df))


def _bounded_join(
    df: DataFrame,
    row_count: int,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    how: str,
) -> DataFrame:
    if _compute_task_count(df, row_count) <= 1:
        return null_safe_join(df, lookup_df, key_cols, how)
    # Nulls inside structs compare equal, and unlike a null-safe join, a struct join preserves the input partitioning.
    left, right = (
        side.withColumn("_key", struct(*key_cols)).drop(*key_cols)
        for side in (df, lookup_df)
    )
    left_cols = (
        col("_key")[name].alias(name) if name in key_cols else name
        for name in df.columns
    )
    return (
        repartition_by_key(left, row_count, "_key")
        .select("_key", *left_cols)
        .join(right, "_key", how)
        .drop("_key")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Check that ``df`` is within both the byte and row limits for a broadcast.

    Spark only considers compressed size, but a few megabytes of sorted names can be millions of rows.
    """
    if not _is_within_broadcast_threshold(df):
        return False
    max_rows = _BROADCAST_TASKS * _get_rows_per_task(df)
    # Each distinct key takes roughly a byte or more, so skip the count if the size in bytes is within the row limit.
    return _estimated_bytes(df) <= max_rows or df.count() <= max_rows


def _is_within_broadcast_threshold(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
