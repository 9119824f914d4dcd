"""Streaming tables of the latest costs. Each keeps the latest rows per key, so replays are idempotent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, min_by, row_number, when

from costlake.functions.amounts import percent_change, status_label, total, trend_label
from costlake.operators.messages import get_valid_snapshots
from costlake.operators.relational import conform, get_max_row_per_key, high_water_mark
from costlake.sources.tables import UpsertTable
from costlake.streaming.job import TableJob

_READING_SCHEMA = "resource_path string, usage_ts timestamp, msg_offset bigint, cost double, usage_day date"


class CostTrend(TableJob):
    """Keeps the two latest readings per resource path to derive its latest cost, percent change, trend and status.

    Two readings are stored per day and ranked across days on read, so a batch rewrites only its own daily partitions.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.readings = UpsertTable(
            spark, f"{location}/readings", _READING_SCHEMA, "usage_day"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return conform(get_valid_snapshots(stream), _READING_SCHEMA)

    def merge(self, batch_df: DataFrame) -> None:
        self.readings.upsert(
            batch_df,
            lambda df: _get_latest_two_readings(
                _last_writes(df), "resource_path", "usage_day"
            ),
        )

    def result(self) -> DataFrame:
        stored_df = self.readings.read()
        readings_df = _get_latest_two_readings(stored_df, "resource_path")
        latest_df = readings_df.groupBy("resource_path").agg(
            F.max("usage_ts").alias("last_ts"),
            max_by("cost", "usage_ts").alias("cost"),
            when(count("*") > 1, min_by("cost", "usage_ts")).alias("previous_cost"),
        )
        return (
            latest_df.withColumn(
                "pct_change", percent_change(col("cost"), col("previous_cost"))
            )
            .withColumn("trend", trend_label(col("pct_change")))
            .withColumn(
                "status",
                status_label(col("last_ts") == high_water_mark(stored_df, "usage_ts")),
            )
        )


def _last_writes(readings_df: DataFrame) -> DataFrame:
    return get_max_row_per_key(
        readings_df, ["resource_path", "usage_ts"], ["msg_offset"]
    )


def _get_latest_two_readings(readings_df: DataFrame, *keys: str) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("usage_ts"))
    )
    return (
        readings_df.withColumn("_age", recency_rank)
        .filter(col("_age") <= 2)
        .drop("_age")
    )


class DailyGroupCost(TableJob):
    """Keeps the last reading per resource path and day, and recomputes group totals for the days in each batch."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        totals_schema = (
            "usage_day date, resource_group string, resources bigint, total_cost double"
        )
        self.closes = UpsertTable(
            spark,
            f"{location}/closes",
            f"{_READING_SCHEMA}, resource_group string",
            "usage_day",
        )
        self.totals = UpsertTable(
            spark, f"{location}/totals", totals_schema, "usage_day"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return conform(get_valid_snapshots(stream), self.closes.schema)

    def merge(self, batch_df: DataFrame) -> None:
        daily_closes_df = self.closes.upsert(
            batch_df,
            lambda df: get_max_row_per_key(
                df, ["resource_path", "usage_day"], ["usage_ts", "msg_offset"]
            ),
        )
        grouped = daily_closes_df.groupBy("usage_day", "resource_group")
        self.totals.replace_partitions(
            grouped.agg(
                count("*").alias("resources"), total("cost").alias("total_cost")
            )
        )

    def result(self) -> DataFrame:
        return self.totals.read()
