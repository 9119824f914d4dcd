"""Transformations for the bronze layer, which stores raw records with their ingest date in ``data_ref``."""

from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    substring,
    unix_date,
    when,
)

from costlake.functions.amounts import total
from costlake.functions.paths import extract_path_parts
from costlake.functions.times import format_minute, midnight, parse_minute, utc_day
from costlake.model import BRONZE_SCHEMA, RECORD_COLUMNS, RESOURCE_KEY_COLUMNS
from costlake.operators.billing import deduplicate_lines
from costlake.operators.relational import conform, with_column_evaluated_once
from costlake.operators.skew import skew_aware_aggregate, sparse_lookup_join
from costlake.sources.folders import materialize

MAX_TIME_RANGES = 32


def with_ingest_date(records: DataFrame, run_date: date) -> DataFrame:
    """Convert records to bronze rows with ``run_date`` as their ingest date."""
    return records.select(*RECORD_COLUMNS, lit(run_date.isoformat()).alias("data_ref"))


def deduplicate_records(bronze: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest ingest date of each."""
    first_ingest_date = F.min("data_ref").alias("data_ref")
    return skew_aware_aggregate(
        bronze,
        ["resource_id", "resource_group"],
        lambda df: df.groupBy(*RECORD_COLUMNS).agg(first_ingest_date),
    )


def has_valid_minute() -> Column:
    """Check whether ``usage_date`` is a valid minute timestamp. Valid strings sort chronologically."""
    return parse_minute(col("usage_date")).isNotNull()


def prefilter_by_usage_date(
    records: DataFrame, bronze: DataFrame, is_timed: Column | None = None
) -> DataFrame:
    """Return a superset of the bronze rows whose ``usage_date`` appears in ``records``.

    Valid timestamps are merged into a bounded number of range predicates so that the scan can skip files and row
    groups. Rows with invalid timestamps are scanned separately, and only if ``records`` contains any. ``is_timed`` is
    an optional, cheaper equivalent of ``has_valid_minute``.
    """
    usage_date = col("usage_date")
    day = unix_date(utc_day(parse_minute(usage_date))).alias("day")
    day_bounds = (
        records.groupBy(day)
        .agg(F.min(usage_date).alias("first"), F.max(usage_date).alias("last"))
        .collect()
    )
    valid_bounds = sorted(row for row in day_bounds if row.day is not None)
    indices_by_gap = sorted(
        range(1, len(valid_bounds)),
        key=lambda i: valid_bounds[i - 1].day - valid_bounds[i].day,
    )
    starts = [0, *sorted(indices_by_gap[: MAX_TIME_RANGES - 1])] if valid_bounds else []
    ranges = (
        usage_date.between(valid_bounds[start].first, valid_bounds[end - 1].last)
        for start, end in pairwise([*starts, len(valid_bounds)])
    )

    is_timed = has_valid_minute() if is_timed is None else is_timed
    candidates = bronze.filter(reduce(or_, ranges, lit(False)) & is_timed)
    return (
        candidates.unionByName(bronze.filter(~is_timed))
        if len(valid_bounds) < len(day_bounds)
        else candidates
    )


def with_expiry(bronze: DataFrame, retention_days: int) -> DataFrame:
    """Flag snapshots as ``is_expired`` if superseded on the same day and at least ``retention_days`` days old.

    Age is measured from the latest snapshot. Totals only read the last minute per resource and day, so removing
    expired rows does not change them. Rows without a valid timestamp or path never expire.
    """
    parsed = with_column_evaluated_once(
        bronze,
        "usage_ts",
        when(col("resource_id").isNotNull(), parse_minute(col("usage_date"))),
    )
    keyed = parsed.withColumns(
        {**extract_path_parts(col("resource_id")), "usage_day": utc_day("usage_ts")}
    )
    by_resource_day = keyed.dropna(subset="usage_ts").groupBy(
        *RESOURCE_KEY_COLUMNS, "usage_day"
    )
    daily_closes = materialize(by_resource_day.agg(F.max("usage_ts").alias("usage_ts")))
    (latest_day,) = daily_closes.select(unix_date(F.max("usage_day"))).first()
    is_past_retention = lit(latest_day) - unix_date("usage_day") >= retention_days
    join_keys = [*RESOURCE_KEY_COLUMNS, "usage_ts"]
    flagged = sparse_lookup_join(
        keyed,
        daily_closes.filter(is_past_retention).select(
            *join_keys, lit(True).alias("is_close")
        ),
        join_keys,
    )
    return flagged.select(
        *bronze.columns,
        coalesce(is_past_retention & isnull("is_close"), lit(False)).alias("is_expired")
    )


def compute_partition_stats(bronze: DataFrame) -> DataFrame:
    """Compute row counts, the usage timestamp range and the number of late-arriving rows per ingest date."""
    records = bronze.groupBy(*RECORD_COLUMNS, "data_ref").agg(
        count("*").alias("copies")
    )
    parsed = records.withColumn("usage_ts", parse_minute(col("usage_date")))
    is_late = col("usage_ts").isNotNull() & (
        substring("usage_date", 1, 10) < col("data_ref")
    )
    stats = parsed.groupBy("data_ref").agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("distinct_rows"),
        F.min("usage_ts").alias("first_usage_ts"),
        F.max("usage_ts").alias("last_usage_ts"),
        F.sum(when(is_late, col("copies")).otherwise(0)).alias("late_rows"),
    )
    # The unpartitioned window is safe because there is only one row per ingest date.
    return stats.withColumn(
        "is_newest", col("data_ref") == F.max("data_ref").over(Window.partitionBy())
    )


def build_backfill_rows(billed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Build bronze rows, timestamped at midnight, for the resources and days that were billed but never polled.

    Backfilled days count as polled on later runs, so the backfill is idempotent.
    """
    polled = bronze.select(
        "resource_id", utc_day(parse_minute(col("usage_date"))).alias("usage_day")
    )
    daily_costs = (
        deduplicate_lines(
            billed.dropna(subset="resource_id"),
            "resource_id",
            "resource_group",
            "currency",
        )
        .groupBy("resource_id", "usage_day", "resource_group", "currency")
        .agg(total("cost").alias("pre_tax_cost"))
    )
    missing = daily_costs.join(
        polled.distinct(), ["resource_id", "usage_day"], "left_anti"
    )
    date_columns = {
        "usage_date": format_minute(midnight("usage_day")),
        "data_ref": col("usage_day"),
    }
    return conform(missing.withColumns(date_columns), BRONZE_SCHEMA)
