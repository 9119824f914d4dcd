"""Gold layer: silver enriched with a trend label and a short-term forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds, when, zeroifnull

from costlake.functions.amounts import trend_label
from costlake.functions.regression import linear_fit_predict
from costlake.functions.times import day_to_epoch_seconds
from costlake.model import FORECAST_SECONDS, GOLD_SCHEMA, RESOURCE_KEY_COLUMNS
from costlake.operators.relational import conform
from costlake.operators.skew import lookup_join


def gold(
    silver: DataFrame,
    series_columns: Sequence[str] = RESOURCE_KEY_COLUMNS,
    horizon: int = FORECAST_SECONDS,
) -> DataFrame:
    """Build gold from silver, replacing any existing forecast. Scans the input more than once."""
    forecasts = compute_partition_forecasts(silver, series_columns, horizon)
    joined = lookup_join(
        silver.drop("forecast_cost"), forecasts, [*series_columns, "partition_date"]
    )
    # Add row-level derived columns after the join to avoid shuffling them.
    return conform(
        with_trend(joined).withColumn("usage_epoch", unix_seconds("usage_ts")),
        GOLD_SCHEMA,
    )


def with_trend(silver: DataFrame) -> DataFrame:
    """Label each row by the direction of its percent change."""
    return silver.withColumn("trend", trend_label(col("pct_change")))


def compute_partition_forecasts(
    silver: DataFrame,
    series_columns: Sequence[str] = RESOURCE_KEY_COLUMNS,
    horizon: int = FORECAST_SECONDS,
) -> DataFrame:
    """Fit a least-squares line per series and ingest day; forecast ``horizon`` seconds past the last non-null cost."""
    cost = col("cost")
    offset_seconds = (
        unix_seconds("usage_ts") - zeroifnull(day_to_epoch_seconds("partition_date"))
    ).cast("double")
    return (
        silver.withColumn("x", when(cost.isNotNull(), offset_seconds))
        .groupBy(*series_columns, "partition_date")
        .agg(
            linear_fit_predict(col("x"), cost, F.max("x") + horizon).alias(
                "forecast_cost"
            )
        )
    )
