"""Metered charges. Unlike snapshots, charges are incremental and can be summed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    struct,
    to_json,
    when,
)

from costlake.functions.amounts import finite_or_null, total, sum_or_zero
from costlake.functions.records import WIRE_NAMES
from costlake.functions.times import (
    MINUTE,
    add_seconds,
    as_utc,
    floor_time,
    format_minute,
    timestamp_literal,
    utc_day,
)
from costlake.model import POLL_SECONDS

LOOKBACK_MINUTES = 2

_CHARGE_GROUP_KEY = ("usage_day", "resource_group", "resource_id", "currency")


def normalize_charges(charges: DataFrame) -> DataFrame:
    """Drop charges without a usage timestamp and add ``usage_day`` and a finite or null ``cost``. Keeps duplicates."""
    columns = {
        "usage_day": utc_day("used_at"),
        "cost": finite_or_null(col("pre_tax_cost")),
    }
    return (
        charges.filter(col("used_at").isNotNull())
        .withColumns(columns)
        .drop("pre_tax_cost")
    )


def aggregate_daily_usage(charges: DataFrame) -> DataFrame:
    """Aggregate charges by day and resource."""
    return _aggregate_charges(normalize_charges(charges), *_CHARGE_GROUP_KEY)


def assign_charges_to_polls(
    charges: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Explode each charge into one row per ``poll_minute`` that covers it. Uncovered charges are dropped.

    A poll covers its own minute and the preceding ``lookback_minutes``. Poll times are derived from the usage
    timestamp, which avoids a range join against the schedule.
    """
    offsets = range(0, lookback_minutes * MINUTE + 1, POLL_SECONDS)
    poll_times = array(
        *(
            add_seconds(_last_covering_poll(lookback_minutes), -seconds)
            for seconds in offsets
        )
    )
    return (
        normalize_charges(charges)
        .withColumn("poll_ts", explode(poll_times))
        .filter(col("poll_ts") >= floor_time("used_at", MINUTE))
        .withColumn("poll_minute", format_minute("poll_ts"))
        .drop("poll_ts")
    )


def aggregate_lookback_usage(
    charges: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Aggregate charges by resource over each poll's lookback window."""
    return _aggregate_charges(
        assign_charges_to_polls(charges, lookback_minutes),
        "poll_minute",
        *_CHARGE_GROUP_KEY
    )


def poll_minute(as_of: datetime) -> datetime:
    """Convert a poll's run time to UTC and truncate it to the minute."""
    return as_utc(as_of).replace(second=0, microsecond=0)


def build_poll_messages(
    charges: DataFrame, as_of: datetime, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Build one poll's messages: a JSON ``payload`` per ``usage_day`` and resource, stamped with the poll minute.

    The window runs from ``lookback_minutes`` before the poll minute through the end of that minute. Its bounds are
    literals, so predicate pushdown lets the scan skip all other charges.
    """
    minute = poll_minute(as_of)
    start = timestamp_literal(minute - timedelta(minutes=lookback_minutes))
    end = timestamp_literal(minute + timedelta(minutes=1))
    totals = aggregate_daily_usage(
        charges.filter((col("used_at") >= start) & (col("used_at") < end))
    )
    records = totals.withColumns(
        {
            "pre_tax_cost": col("cost"),
            "usage_date": format_minute(timestamp_literal(minute)),
        }
    )
    payload = struct(
        *(col(name).alias(wire_name) for name, wire_name in WIRE_NAMES.items())
    )
    return records.select(
        "usage_day", to_json(payload, {"ignoreNullFields": "false"}).alias("payload")
    )


def compute_lookback_coverage(
    charges: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Compare total charges with those missed between consecutive lookback windows, per day and currency."""
    is_missed = _last_covering_poll(lookback_minutes) < floor_time("used_at", MINUTE)
    return (
        normalize_charges(charges)
        .select(
            "charge_id", "usage_day", "currency", "cost", is_missed.alias("is_missed")
        )
        .distinct()
        .withColumn("missed_cost", when(col("is_missed"), col("cost")))
        .groupBy("usage_day", "currency")
        .agg(
            count("*").alias("charges"),
            count_if("is_missed").alias("missed_charges"),
            sum_or_zero("cost").alias("cost"),
            sum_or_zero("missed_cost").alias("missed_cost"),
        )
    )


def _last_covering_poll(lookback_minutes: int) -> Column:
    return floor_time(add_seconds("used_at", lookback_minutes * MINUTE), POLL_SECONDS)


def _aggregate_charges(charges: DataFrame, *key_cols: str) -> DataFrame:
    deduplicated = charges.select("charge_id", *key_cols, "cost").distinct()
    return deduplicated.groupBy(*key_cols).agg(
        count("*").alias("charges"), total("cost").alias("cost")
    )
