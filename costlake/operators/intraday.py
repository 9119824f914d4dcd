"""Intraday changes in running cost totals.

Snapshots are first aggregated to one row per resource and minute or hour, so window partitions hold at most
1,440 rows and duplicate input rows do not affect the result.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from costlake.functions.amounts import total
from costlake.functions.times import HOUR, floor_time, utc_day
from costlake.model import RESOURCE_KEY_COLUMNS
from costlake.operators.relational import get_max_row_per_key


def resource_day_window(timestamp_column: str) -> WindowSpec:
    """Return a window partitioned by resource and UTC day and ordered by ``timestamp_column``."""
    return Window.partitionBy(*RESOURCE_KEY_COLUMNS, utc_day(timestamp_column)).orderBy(
        timestamp_column
    )


def get_max_cost_per_minute(snapshots: DataFrame) -> DataFrame:
    """Return the maximum non-null cost per resource and minute."""
    snapshots_with_cost = snapshots.filter(col("cost").isNotNull())
    return snapshots_with_cost.groupBy(*RESOURCE_KEY_COLUMNS, "usage_ts").agg(
        F.max("cost").alias("cost")
    )


def compute_hourly_increments(snapshots: DataFrame) -> DataFrame:
    """Compute the change in each resource's running total for every hour with a non-null cost."""
    snapshots_with_cost = snapshots.filter(col("cost").isNotNull()).select(
        *RESOURCE_KEY_COLUMNS,
        floor_time("usage_ts", HOUR).alias("hour_start"),
        "usage_ts",
        "cost"
    )
    hourly_closes = get_max_row_per_key(
        snapshots_with_cost, [*RESOURCE_KEY_COLUMNS, "hour_start"], ["usage_ts", "cost"]
    )
    increment = col("cost") - lag("cost", 1, 0.0).over(
        resource_day_window("hour_start")
    )
    return hourly_closes.select(
        *RESOURCE_KEY_COLUMNS, "hour_start", increment.alias("increment")
    )


def compute_hourly_spend(snapshots: DataFrame) -> DataFrame:
    """Compute hourly spend per resource group."""
    return (
        compute_hourly_increments(snapshots)
        .groupBy("resource_group", "hour_start")
        .agg(count("*").alias("resources"), total("increment").alias("spend"))
    )


def find_cost_corrections(snapshots: DataFrame) -> DataFrame:
    """Find intraday decreases in a running total (credits or corrections), excluding the midnight reset."""
    day_window = resource_day_window("usage_ts")
    lag_columns = {
        "previous_ts": lag("usage_ts").over(day_window),
        "previous_cost": lag("cost").over(day_window),
    }
    decreases = (
        get_max_cost_per_minute(snapshots)
        .withColumns(lag_columns)
        .filter(col("cost") < col("previous_cost"))
    )
    return decreases.withColumn("fall", col("previous_cost") - col("cost"))
