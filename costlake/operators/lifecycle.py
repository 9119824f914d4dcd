"""Resource lifecycle analysis: active, inactive, idle and rising-cost resources."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_prepend,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lag,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from costlake.functions.amounts import total
from costlake.functions.times import add_seconds, minutes_between, utc_day
from costlake.model import ACTIVE, RESOURCE_KEY_COLUMNS, RISING
from costlake.operators.gold import compute_partition_forecasts, with_trend
from costlake.operators.ordering import with_row_number
from costlake.operators.relational import get_max_row_per_key, null_safe_join
from costlake.operators.skew import get_latest_rows, lookup_join
from costlake.operators.snapshots import (
    SNAPSHOT_IDENTITY,
    latest_poll_time,
    parse_snapshots,
    deduplicate_snapshots,
)
from costlake.sources.folders import materialize


def get_active_resources(bronze: DataFrame) -> DataFrame:
    """Return the resources present in the latest poll."""
    return (
        parse_snapshots(bronze)
        .filter(col("usage_ts") == latest_poll_time(bronze))
        .select(*RESOURCE_KEY_COLUMNS)
        .distinct()
    )


def get_latest_snapshots(bronze: DataFrame) -> DataFrame:
    """Return the distinct snapshots at each resource's latest minute. Only that small subset is deduplicated."""
    latest = get_latest_rows(parse_snapshots(bronze), RESOURCE_KEY_COLUMNS)
    return latest.select(
        *SNAPSHOT_IDENTITY, "subscription_id", "provider", "resource_name"
    ).distinct()


def vanished_resources(bronze: DataFrame) -> DataFrame:
    """Return the last snapshots of resources missing from the latest poll, with the minutes since last seen."""
    minutes_missing = minutes_between("usage_ts", latest_poll_time(bronze)).alias(
        "minutes_missing"
    )
    latest = get_latest_snapshots(bronze).select(
        *RESOURCE_KEY_COLUMNS,
        "provider",
        "cost",
        "currency",
        "usage_ts",
        minutes_missing,
    )
    return latest.filter(col("minutes_missing") > 0)


def compute_series_stats(bronze: DataFrame) -> DataFrame:
    """Compute each resource's snapshot count, time span and longest gap, and whether it is in the latest poll.

    Timestamps are collected per day (at most 1,440 each), and gaps are measured within and between days.
    """
    daily_stats = (
        deduplicate_snapshots(bronze)
        .groupBy(*RESOURCE_KEY_COLUMNS, utc_day("usage_ts").alias("usage_day"))
        .agg(
            count("*").alias("snapshots"),
            sort_array(collect_set("usage_ts")).alias("times"),
        )
    )
    previous_close_ts = lag(array_max("times")).over(
        Window.partitionBy(*RESOURCE_KEY_COLUMNS).orderBy("usage_day")
    )
    gaps = zip_with(array_prepend("times", col("day_before")), "times", minutes_between)
    stats = (
        daily_stats.withColumn("day_before", previous_close_ts)
        .groupBy(*RESOURCE_KEY_COLUMNS)
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.min(array_min("times")).alias("first_ts"),
            F.max(array_max("times")).alias("last_ts"),
            count("*").alias("days_seen"),
            F.max(array_max(gaps)).alias("longest_gap_minutes"),
        )
    )
    return stats.withColumn("is_active", col("last_ts") == latest_poll_time(bronze))


def find_idle_resources(
    bronze: DataFrame, idle_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find resources with zero cost in the latest poll and no charge or credit within ``idle_threshold``."""
    snapshots = parse_snapshots(bronze)
    usage_ts = col("usage_ts")
    last_charged_ts = col("last_charged_ts")
    idle_cutoff = add_seconds("last_free_ts", -int(idle_threshold.total_seconds()))
    idle_resources = (
        snapshots.groupBy(*RESOURCE_KEY_COLUMNS)
        .agg(
            F.max(when(col("cost") != 0, usage_ts)).alias("last_charged_ts"),
            F.max(when(col("cost") == 0, usage_ts)).alias("last_free_ts"),
        )
        .filter(col("last_free_ts") == latest_poll_time(bronze))
        .filter(last_charged_ts.isNull() | (last_charged_ts <= idle_cutoff))
    )
    return (
        lookup_join(
            snapshots.drop("provider", "partition_date"),
            materialize(idle_resources),
            RESOURCE_KEY_COLUMNS,
            "inner",
        )
        .filter(last_charged_ts.isNull() | (usage_ts > last_charged_ts))
        .groupBy(*RESOURCE_KEY_COLUMNS, "last_charged_ts")
        .agg(
            F.min(usage_ts).alias("idle_since"),
            count_distinct(struct(*SNAPSHOT_IDENTITY)).alias("idle_snapshots"),
        )
    )


def build_rising_cost_watchlist(silver: DataFrame) -> DataFrame:
    """Return active resources whose latest trend is rising, with forecasts, ranked by cost per subscription."""
    order_columns = ["usage_ts", "cost", "pct_change", "partition_date"]
    active = materialize(
        silver.filter(col("status") == ACTIVE).select(
            *RESOURCE_KEY_COLUMNS, *order_columns
        )
    )
    latest_rows = get_max_row_per_key(active, RESOURCE_KEY_COLUMNS, order_columns)
    enriched = materialize(
        null_safe_join(
            latest_rows,
            compute_partition_forecasts(active),
            [*RESOURCE_KEY_COLUMNS, "partition_date"],
        )
    )
    subscription_totals = enriched.groupBy("subscription_id").agg(
        total("cost").alias("subscription_cost")
    )
    rising = lookup_join(
        with_trend(enriched).filter(col("trend") == RISING),
        subscription_totals,
        ["subscription_id"],
    ).select(
        *RESOURCE_KEY_COLUMNS,
        "cost",
        "pct_change",
        "forecast_cost",
        try_divide("cost", "subscription_cost").alias("subscription_share"),
    )
    rank_order = [desc("cost"), "resource_name", "resource_group"]
    return with_row_number(rising, "watch_rank", rank_order, within=["subscription_id"])
