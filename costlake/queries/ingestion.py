"""Bronze ingestion queries for the cost service, the landing bucket and the billing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from costlake.model import RECORD_COLUMNS
from costlake.operators import landing, responses, usage
from costlake.operators.messages import decode_records
from costlake.operators.relational import get_max_timestamp
from costlake.plans import ingest, maintenance
from costlake.plans.lake import Lake
from costlake.queries.workspace import (
    build_bronze_lake,
    read_landing_listing,
    read_billed,
)
from costlake.sources.inputs import read_bronze, read_input


def publish_cost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per row of each polled response and return the topic's decoded records."""
    lake = Lake.scratch(spark)
    ingest.publish_responses(lake, read_input(spark, data_dir, "cost_responses"))
    return decode_records(lake.topic.read()).select(
        "poll_id", "row_index", *RECORD_COLUMNS
    )


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poll outcomes per subscription to detect silent failures."""
    return responses.audit_responses(read_input(spark, data_dir, "cost_responses"))


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum metered charges by day and resource, matching the aggregation requested from the cost service."""
    return usage.aggregate_daily_usage(read_input(spark, data_dir, "usage_charges"))


def lookback_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges per resource over the two-minute lookback window of each five-minute poll."""
    return usage.aggregate_lookback_usage(read_input(spark, data_dir, "usage_charges"))


def run_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-minute poll as of the latest charge timestamp and return the published messages."""
    charges_df = read_input(spark, data_dir, "usage_charges")
    published_df = ingest.publish_poll(
        Lake.scratch(spark), charges_df, get_max_timestamp(charges_df, "used_at")
    )
    return decode_records(published_df).select("usage_day", *RECORD_COLUMNS)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new records from the landing files to bronze and return the table's distinct rows."""
    files_df, listed_at = read_landing_listing(spark, data_dir)
    lake = build_bronze_lake(spark, data_dir)
    ingest.load_landed_files(lake, files_df, listed_at.date())
    return lake.bronze.read().distinct()


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze, removing duplicates left by repeated appends, and return the table."""
    lake = build_bronze_lake(spark, data_dir)
    maintenance.compact_bronze(lake)
    return lake.bronze.read()


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive intraday snapshots after three days and return all rows labeled with the table that stores them."""
    lake = build_bronze_lake(spark, data_dir)
    maintenance.archive_old_snapshots(lake)
    retained_df = lake.bronze.read().select(lit("bronze").alias("stored_in"), "*")
    return retained_df.union(
        maintenance.archived_snapshots(lake).select(lit("archive"), "*")
    )


def read_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON lines of the daily billing files and return deduplicated, typed rows."""
    lake = Lake.scratch(spark)
    ingest.load_billing_files(lake, read_input(spark, data_dir, "export_lines"))
    return lake.billing.read()


def export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze with billed days that were never polled and return the inserted rows."""
    return ingest.backfill_bronze(
        build_bronze_lake(spark, data_dir), read_billed(spark, data_dir)
    )


def landing_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON landing files that are more than an hour old and due for cleanup."""
    return maintenance.clean_landing(
        Lake.scratch(spark), *read_landing_listing(spark, data_dir)
    )


def unloaded_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expired landing files with content that was never loaded into bronze and would be lost on cleanup."""
    expired_df = landing.expired_files(*read_landing_listing(spark, data_dir))
    return landing.unloaded_content(expired_df, read_bronze(spark, data_dir))
