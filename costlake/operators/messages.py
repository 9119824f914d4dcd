"""Decode and validate cost topic messages. These operators are stateless, so they work in streaming and batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from costlake.functions.records import WIRE_FIELDS, parse_json_object, record_columns
from costlake.functions.times import parse_minute, utc_day
from costlake.operators.relational import with_column_evaluated_once


def decode_records(df: DataFrame, json_column: str = "payload") -> DataFrame:
    """Parse ``json_column`` into the five record columns and add an ``is_record`` flag for valid JSON objects."""
    parsed = with_column_evaluated_once(
        df, "_record", parse_json_object(col(json_column), WIRE_FIELDS)
    )
    record = col("_record")
    return parsed.withColumns(
        {**record_columns(record), "is_record": record.isNotNull()}
    ).drop("_record")


def landing_reject_reason() -> Column:
    """Return the reason a decoded message cannot be assigned a landing object name, or null if it can."""
    return (
        when(~col("is_record"), "not_json")
        .when(col("resource_id").isNull(), "no_path")
        .when(col("usage_date").isNull(), "no_time")
    )


def decode_snapshots(messages: DataFrame) -> DataFrame:
    """Add typed snapshot columns to each message; ``flaw`` holds the reject reason for invalid messages."""
    decoded = with_column_evaluated_once(
        decode_records(messages), "usage_ts", parse_minute(col("usage_date"))
    )
    reject_reason = landing_reject_reason().when(col("usage_ts").isNull(), "bad_time")
    return (
        decoded.withColumns({"usage_day": utc_day("usage_ts"), "flaw": reject_reason})
        .withColumnsRenamed({"resource_id": "resource_path", "pre_tax_cost": "cost"})
        .drop("is_record")
    )


def get_valid_snapshots(messages: DataFrame) -> DataFrame:
    """Return typed snapshots for messages with a resource path and a valid timestamp, including redeliveries."""
    return (
        decode_snapshots(messages).filter(col("flaw").isNull()).drop("flaw", "payload")
    )
