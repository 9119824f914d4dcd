"""Parse raw bronze rows into typed cost snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from costlake.functions.amounts import finite_or_null
from costlake.functions.paths import extract_path_parts
from costlake.functions.times import parse_day, parse_minute
from costlake.model import RECORD_COLUMNS
from costlake.operators.bronze import deduplicate_records
from costlake.operators.relational import high_water_mark, with_column_evaluated_once

SNAPSHOT_COLUMNS = (
    "resource_path",
    "subscription_id",
    "resource_group",
    "provider",
    "resource_name",
    "cost",
    "currency",
    "usage_ts",
    "partition_date",
)
SNAPSHOT_IDENTITY = ("resource_path", "resource_group", "currency", "cost", "usage_ts")


def normalize_types(bronze: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse the cost, usage timestamp and ingest date of every bronze row. Invalid values become null."""
    return with_column_evaluated_once(
        bronze, "usage_ts", parse_minute(col("usage_date"))
    ).select(
        col("resource_id").alias("resource_path"),
        "resource_group",
        finite_or_null(col("pre_tax_cost")).alias("cost"),
        "currency",
        "usage_ts",
        parse_day(col("data_ref")).alias("partition_date"),
        *extra_cols,
    )


def parse_snapshots(bronze: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse bronze rows that have a resource path and a valid timestamp, splitting the path into its components.

    Duplicates are retained, which saves a shuffle for jobs that only need min, max or distinct values. ``extra_cols``
    names additional columns to pass through.
    """
    typed = normalize_types(bronze, *extra_cols).filter(
        "resource_path IS NOT NULL AND usage_ts IS NOT NULL"
    )
    return typed.withColumns(extract_path_parts(col("resource_path"))).select(
        *SNAPSHOT_COLUMNS, *extra_cols
    )


def deduplicate_snapshots(bronze: DataFrame) -> DataFrame:
    """Deduplicate snapshots, keeping the earliest ingest date. Different costs for the same minute are all retained."""
    return parse_snapshots(
        deduplicate_records(
            bronze.withColumn("pre_tax_cost", finite_or_null(col("pre_tax_cost")))
        )
    )


def count_rows_per_path(bronze: DataFrame) -> DataFrame:
    """Count rows per resource path and group as ``stored_rows``, parsing paths only after the aggregation."""
    counts = (
        bronze.dropna(subset="resource_id")
        .groupBy("resource_id", "resource_group")
        .count()
    )
    return counts.withColumnRenamed("count", "stored_rows").withColumns(
        extract_path_parts(col("resource_id"))
    )


def latest_poll_time(bronze: DataFrame) -> Column:
    """Return the latest snapshot timestamp as a scalar subquery that parses each distinct minute once."""
    minutes = (
        bronze.filter(col("resource_id").isNotNull()).select("usage_date").distinct()
    )
    return high_water_mark(
        with_column_evaluated_once(
            minutes, "usage_ts", parse_minute(col("usage_date"))
        ),
        "usage_ts",
    )


def profile_bronze(bronze: DataFrame) -> DataFrame:
    """Compute the statistics needed to build silver, in a single pass that parses each path once.

    The result has ``stored_rows``, ``last_ts`` and the first and last ingest date per resource path and group, plus
    one row for each distinct rejected record, held in ``reject``.
    """
    timestamped = with_column_evaluated_once(
        bronze, "usage_ts", parse_minute(col("usage_date"))
    )
    rejected_record = when(
        isnull("usage_ts") | isnull("resource_id"), struct(*RECORD_COLUMNS, "data_ref")
    ).alias("reject")
    grouped = timestamped.groupBy("resource_id", "resource_group", rejected_record)
    ingest_date = col("data_ref").try_cast("date")
    date_bounds = F.min(ingest_date).alias("first_day"), F.max(ingest_date).alias(
        "last_day"
    )
    stats = grouped.agg(
        count("*").alias("stored_rows"),
        F.max("usage_ts").alias("last_ts"),
        *date_bounds,
    )
    return stats.withColumns(extract_path_parts(col("resource_id")))


def get_ingest_day_span(profile: DataFrame) -> int | None:
    """Return the number of days from the first to the last ingest date, inclusive, in a ``profile_bronze`` result."""
    return profile.select(date_diff(F.max("last_day"), F.min("first_day")) + 1).first()[
        0
    ]


def get_rejected_rows(profile: DataFrame) -> DataFrame:
    """Return the distinct bronze rows with an invalid timestamp or no path from a ``profile_bronze`` result."""
    return profile.filter(col("reject").isNotNull()).select("reject.*")


def _fatal_checks() -> dict[str, Column]:
    return {
        "bad_time": parse_minute(col("usage_date")).isNull(),
        "no_path": col("resource_id").isNull(),
    }


def _warning_checks() -> dict[str, Column]:
    return {
        "odd_path": array_contains(
            array(*extract_path_parts(col("resource_id")).values()), ""
        ),
        "no_cost": finite_or_null(col("pre_tax_cost")).isNull(),
        "no_group": coalesce("resource_group", lit("")) == "",
        "no_currency": coalesce("currency", lit("")) == "",
    }


def find_quality_issues(bronze: DataFrame, fatal_only: bool = False) -> DataFrame:
    """Return one row per distinct bronze row and failed check. A fatal issue excludes the row from every series.

    Valid rows are filtered out before deduplication, so only failing rows are shuffled.
    """
    fatal_checks = _fatal_checks()
    checks = fatal_checks if fatal_only else fatal_checks | _warning_checks()
    check_results = array(*(when(failed, name) for name, failed in checks.items()))
    issues = bronze.withColumn("finding", explode(check_results)).filter(
        col("finding").isNotNull()
    )
    return issues.distinct().withColumn("is_fatal", col("finding").isin(*fatal_checks))
