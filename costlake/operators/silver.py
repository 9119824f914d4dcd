"""Silver layer: cost time series with status, tombstones and percent change between consecutive snapshots."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    inline,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from costlake.functions.amounts import percent_change, status_label
from costlake.functions.paths import extract_path_parts
from costlake.functions.times import midnight, utc_day
from costlake.model import INACTIVE, RESOURCE_KEY_COLUMNS, SILVER_SCHEMA
from costlake.operators.ordering import with_previous
from costlake.operators.relational import conform, high_water_mark, null_safe_join
from costlake.operators.skew import compute_skew_stats, repartition_by_key
from costlake.operators.snapshots import (
    SNAPSHOT_IDENTITY,
    profile_bronze,
    parse_snapshots,
    deduplicate_snapshots,
)
from costlake.sources.folders import materialize

# A series is ordered by timestamp; the other columns are tie-breakers that keep reruns deterministic.
SERIES_ORDER = (
    "usage_ts",
    "cost",
    "subscription_id",
    "resource_group",
    "provider",
    "currency",
    "partition_date",
)


def silver(
    bronze: DataFrame,
    series_key: Sequence[str] = RESOURCE_KEY_COLUMNS,
    profile: DataFrame | None = None,
    newest_ts: Column | None = None,
) -> DataFrame:
    """Build the silver layer from bronze, with one time series per ``series_key``.

    Unskewed series are deduplicated and get their status, tombstones and percent change in a single shuffle. However,
    one series can hold a large share of all rows: many resources are named 'default', and all unparseable paths share
    a key. A profiling pass detects these skewed series, which are processed separately, each across many tasks.

    ``profile`` is the materialized output of that pass (``profile_bronze``), if already available. ``newest_ts`` is
    the latest poll timestamp; pass it when ``bronze`` covers only part of the history.
    """
    path_stats = (
        materialize(profile_bronze(bronze)) if profile is None else profile
    ).filter(col("reject").isNull())
    newest_ts = (
        high_water_mark(path_stats, "last_ts") if newest_ts is None else newest_ts
    )
    row_count, is_skewed = compute_skew_stats(
        path_stats, series_key, weight="stored_rows"
    )
    parsed = bronze.dropna(subset="resource_id").withColumns(
        extract_path_parts(col("resource_id"))
    )
    if is_skewed is None:
        return _build_unskewed_silver(parsed, row_count, series_key, newest_ts)
    unskewed = _build_unskewed_silver(
        parsed.filter(~is_skewed), row_count, series_key, newest_ts
    )
    return unskewed.unionByName(
        _build_skewed_silver(parsed.filter(is_skewed), series_key, newest_ts)
    )


def flag_status(snapshots: DataFrame, newest_ts: Column) -> DataFrame:
    """Mark all rows of a series active if its ``last_ts`` equals the latest poll timestamp, and inactive otherwise."""
    return snapshots.withColumn("status", status_label(col("last_ts") == newest_ts))


def add_tombstones(flagged: DataFrame) -> DataFrame:
    """Add a tombstone for each final row of an inactive series: a zero-cost copy at the next midnight."""
    needs_tombstone = (col("status") == INACTIVE) & (col("usage_ts") == col("last_ts"))
    next_day = date_add(utc_day("usage_ts"), 1)
    overrides = {
        "cost": lit(0.0),
        "usage_ts": midnight(next_day),
        "partition_date": next_day,
    }
    original = struct(*overrides)
    tombstone = struct(*(value.alias(name) for name, value in overrides.items()))
    versions = when(needs_tombstone, array(original, tombstone)).otherwise(
        array(original)
    )
    return flagged.select(
        *(name for name in flagged.columns if name not in overrides), inline(versions)
    )


def with_pct_change(rows: DataFrame) -> DataFrame:
    """Add the percent change from ``previous_cost``. Series span days, so the midnight reset appears as a drop."""
    return rows.withColumn(
        "pct_change", percent_change(col("cost"), col("previous_cost"))
    )


def _build_unskewed_silver(
    bronze: DataFrame, row_count: int, series_key: Sequence[str], newest_ts: Column
) -> DataFrame:
    # Only a hash of the series key is shuffled with each row. Sorting by it first avoids most long string comparisons.
    partitioned = repartition_by_key(
        bronze.withColumn("_hash", xxhash64(*series_key)), row_count, "_hash"
    )
    series_window = Window.partitionBy("_hash", *series_key)
    dedup_window = series_window.orderBy("usage_ts", *SNAPSHOT_IDENTITY, "data_ref")
    is_duplicate = reduce(
        and_,
        (
            lag(name).over(dedup_window).eqNullSafe(col(name))
            for name in SNAPSHOT_IDENTITY
        ),
    )
    last_ts = F.max("usage_ts").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        parse_snapshots(partitioned, "_hash", "data_ref")
        .withColumns({"_is_copy": is_duplicate, "last_ts": last_ts})
        .filter(~col("_is_copy"))
        .transform(flag_status, newest_ts)
        .transform(add_tombstones)
        .withColumn(
            "previous_cost", lag("cost").over(series_window.orderBy(*SERIES_ORDER))
        )
        .transform(with_pct_change)
        .transform(conform, SILVER_SCHEMA)
    )


def _build_skewed_silver(
    bronze: DataFrame, series_key: Sequence[str], newest_ts: Column
) -> DataFrame:
    snapshots = materialize(deduplicate_snapshots(bronze))
    # Safe to broadcast: one row per skewed series, so fewer than skew.MAX_SKEWED_KEYS rows.
    last_timestamps = broadcast(
        snapshots.groupBy(*series_key).agg(F.max("usage_ts").alias("last_ts"))
    )
    # The hash breaks ties between identical tombstones so that they can be split across range partitions too.
    order_cols = [*(name for name in SERIES_ORDER if name not in series_key), "_hash"]
    return (
        null_safe_join(
            snapshots.withColumn("_hash", xxhash64(*SNAPSHOT_IDENTITY)),
            last_timestamps,
            series_key,
        )
        .transform(flag_status, newest_ts)
        .transform(add_tombstones)
        .transform(with_previous, "cost", order_cols, series_key)
        .transform(with_pct_change)
        .transform(conform, SILVER_SCHEMA)
    )
