"""Readers for the input tables: Parquet files or folders named ``<table>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from costlake.model import BRONZE_SCHEMA, DIMENSION_SCHEMA, FILE_LISTING_SCHEMA
from costlake.operators.relational import conform
from costlake.sources.folders import create_scratch_folder
from costlake.sources.streams import file_stream, replay

INPUT_SCHEMAS = {
    # One row per HTTP response from the cost service.
    "cost_responses": (
        "poll_id bigint, subscription_id string, polled_at timestamp, http_status int, response_body string"
    ),
    # One row per message on the cost topic.
    "cost_messages": "msg_offset bigint, arrived_at timestamp, payload string",
    # One row per object in the landing bucket, including its content.
    "landing_files": f"{FILE_LISTING_SCHEMA}, file_text string",
    # One row per stored raw record, with its ingestion date.
    "bronze_costs": BRONZE_SCHEMA,
    # One row per line of a daily billing file, parsed into columns.
    "daily_exports": (
        "export_id string, export_file string, pre_tax_cost double, usage_date bigint, "
        "resource_group string, resource_id string, currency string"
    ),
    # One row per line of a daily billing file, as raw text.
    "export_lines": "export_file string, line_text string",
    # One row per metered charge. Unlike a snapshot's cost, its cost is incremental.
    "usage_charges": (
        "charge_id bigint, used_at timestamp, reported_at timestamp, pre_tax_cost double, "
        "resource_group string, resource_id string, currency string"
    ),
    # The rows of the serving dimension as written by a previous load.
    "stored_resources": (
        "resource_key bigint, resource_name string, subscription_id string, resource_group string, "
        "provider string, resource_status string, currency string, cost_trend string"
    ),
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    # A file stream only accepts a single file as a glob pattern; this pattern also matches a folder of that name.
    return file_stream(spark, f"{data_dir}/{{{table}.parquet}}", INPUT_SCHEMAS[table])


def replay_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Replay an input table as a stream of multiple micro-batches."""
    return replay(
        spark,
        f"{data_dir}/{table}.parquet",
        INPUT_SCHEMAS[table],
        f"{create_scratch_folder(spark)}/{table}",
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history of raw cost records."""
    return read_input(spark, data_dir, "bronze_costs")


def read_stored_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dimension from a previous load and conform it to the current schema."""
    stored_df = read_input(spark, data_dir, "stored_resources")
    renamed_df = stored_df.withColumnsRenamed(
        {"resource_status": "status", "cost_trend": "trend"}
    )
    return conform(renamed_df, DIMENSION_SCHEMA)
