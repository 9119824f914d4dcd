"""Streaming tables of additive aggregates, which must count each row exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from costlake.functions.amounts import total
from costlake.functions.regression import regression_terms, predict_from_sums
from costlake.functions.times import (
    HOUR,
    add_seconds,
    floor_time,
    format_minute,
    second_of_day,
    utc_day,
)
from costlake.model import FORECAST_SECONDS
from costlake.operators.messages import get_valid_snapshots
from costlake.operators.relational import conform, get_new_rows, build_pruning_filter
from costlake.operators.usage import normalize_charges
from costlake.sources.tables import Table, UpsertTable
from costlake.streaming.job import TableJob


class AggregationLedger:
    """Tracks the distinct rows aggregated into ``target_table``.

    Each row is recorded with the target table's current version and stays pending until that table commits
    its next version. If a job fails between the two writes, its rows are still pending when the batch is
    replayed; if it fails after both, they are not counted again.
    """

    def __init__(
        self,
        location: str,
        schema: str,
        narrow_by: Sequence[str],
        target_table: UpsertTable,
    ):
        self.entries = Table(
            target_table.spark,
            location,
            f"{schema}, due_at bigint",
            partition_by=narrow_by[0],
        )
        self.narrow_by = narrow_by
        self.sums = target_table

    def due(self, batch_df: DataFrame) -> DataFrame:
        """Record a batch in the ledger and return its distinct rows that have not been aggregated yet."""
        version = self.sums.version()
        pruning_filter = (
            build_pruning_filter(batch_df, self.narrow_by)
            if self.entries.version()
            else lit(True)
        )
        new_rows_df = get_new_rows(
            batch_df, self.entries.read().filter(pruning_filter), batch_df.columns
        )
        self.entries.append(new_rows_df.withColumn("due_at", lit(version)))
        return (
            self.entries.read()
            .filter(pruning_filter & (col("due_at") == version))
            .drop("due_at")
        )


class LiveForecast(TableJob):
    """Maintains a forecast per resource path and day by incrementally updating its linear regression sums."""

    POINT = "resource_path string, usage_date string, usage_ts timestamp, cost double, usage_day date"

    def __init__(
        self, spark: SparkSession, location: str, horizon: int = FORECAST_SECONDS
    ):
        super().__init__(spark, location)
        self.horizon = horizon
        schema = (
            "resource_path string, usage_day date, points bigint, last_ts timestamp, forecast_cost double, "
            "sum_x double, sum_y double, sum_xx double, sum_xy double"
        )
        self.forecasts = UpsertTable(
            spark, f"{location}/forecasts", schema, "usage_day"
        )
        self.ledger = AggregationLedger(
            f"{location}/points",
            self.POINT,
            ["usage_day", "usage_date"],
            self.forecasts,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return conform(
            get_valid_snapshots(stream).filter(col("cost").isNotNull()), self.POINT
        )

    def merge(self, batch_df: DataFrame) -> None:
        terms = regression_terms(second_of_day("usage_ts").cast("double"), col("cost"))
        initial_columns = {
            **terms,
            "last_ts": col("usage_ts"),
            "forecast_cost": lit(None),
        }

        def refit(rows: DataFrame) -> DataFrame:
            grouped = rows.groupBy("resource_path", "usage_day")
            sums_df = grouped.agg(
                F.max("last_ts").alias("last_ts"),
                *(F.sum(name).alias(name) for name in terms),
            )
            return sums_df.withColumn(
                "forecast_cost",
                predict_from_sums(second_of_day("last_ts") + self.horizon),
            )

        self.forecasts.upsert(
            self.ledger.due(batch_df).withColumns(initial_columns), refit
        )

    def result(self) -> DataFrame:
        return self.forecasts.read().select(
            "resource_path", "usage_day", "points", "last_ts", "forecast_cost"
        )


class HourlyUsage(TableJob):
    """Sums metered charges per usage hour, resource group and currency, with no cutoff for late-arriving data."""

    CHARGE = (
        "charge_id bigint, hour_start timestamp, resource_group string, currency string, cost double, "
        "is_late boolean, reported_minute string, reported_day date"
    )

    def __init__(
        self, spark: SparkSession, location: str, late_after_seconds: int = HOUR
    ):
        super().__init__(spark, location)
        self.late_after_seconds = late_after_seconds
        schema = (
            "hour_start timestamp, resource_group string, currency string, charges bigint, "
            "late_charges bigint, cost double, usage_day date"
        )
        self.hours = UpsertTable(spark, f"{location}/hours", schema, "usage_day")
        self.ledger = AggregationLedger(
            f"{location}/charges",
            self.CHARGE,
            ["reported_day", "reported_minute"],
            self.hours,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        derived_columns = {
            "hour_start": floor_time("used_at", HOUR),
            "is_late": col("reported_at")
            > add_seconds("used_at", self.late_after_seconds),
            "reported_minute": format_minute("reported_at"),
            "reported_day": utc_day("reported_at"),
        }
        return conform(
            normalize_charges(stream).withColumns(derived_columns), self.CHARGE
        )

    def merge(self, batch_df: DataFrame) -> None:
        initial_columns = {
            "charges": lit(1),
            "late_charges": col("is_late"),
            "usage_day": utc_day("hour_start"),
        }
        self.hours.upsert(
            self.ledger.due(batch_df).withColumns(initial_columns),
            _aggregate_hourly_usage,
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("usage_day")


def _aggregate_hourly_usage(rows: DataFrame) -> DataFrame:
    return rows.groupBy("usage_day", "hour_start", "resource_group", "currency").agg(
        F.sum("charges").alias("charges"),
        F.sum("late_charges").alias("late_charges"),
        total("cost").alias("cost"),
    )
