"""Linear regression forecasts. Each job fits all of its regressions in a single aggregation or window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    avg,
    col,
    count,
    datediff,
    greatest,
    lag,
    last_day,
    lit,
    regr_slope,
    sequence,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from costlake.functions.amounts import sum_or_zero
from costlake.functions.regression import linear_fit_predict
from costlake.functions.times import DAY, second_of_day, utc_day
from costlake.model import FORECAST_SECONDS, RESOURCE_KEY_COLUMNS
from costlake.operators.billing import deduplicate_lines
from costlake.operators.intraday import get_max_cost_per_minute, resource_day_window
from costlake.operators.relational import get_max_row_per_key, high_water_mark


def forecast_latest_day(
    snapshots: DataFrame, horizon: int = FORECAST_SECONDS
) -> DataFrame:
    """Forecast each resource's running total ``horizon`` seconds ahead and at midnight, using only its latest day."""
    x, cost = col("x"), col("cost")
    daily_forecasts = (
        snapshots.filter(cost.isNotNull())
        .withColumn("x", second_of_day("usage_ts").cast("double"))
        .groupBy(*RESOURCE_KEY_COLUMNS, utc_day("usage_ts").alias("usage_day"))
        .agg(
            count("*").alias("points"),
            F.max("usage_ts").alias("last_ts"),
            linear_fit_predict(x, cost, F.max(x) + horizon).alias("forecast_cost"),
            linear_fit_predict(x, cost, lit(DAY)).alias("day_end_cost"),
        )
    )
    return get_max_row_per_key(
        daily_forecasts.drop("usage_day"), RESOURCE_KEY_COLUMNS, ["last_ts"]
    )


def backtest(snapshots: DataFrame) -> DataFrame:
    """Compare the daily mean absolute error of an expanding-window linear fit and a naive last-value forecast."""
    cost = col("cost")
    day_window = resource_day_window("usage_ts")
    history_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    slope = regr_slope(cost, "x").over(history_window)
    predictions = (
        get_max_cost_per_minute(snapshots)
        .withColumn("x", second_of_day("usage_ts").cast("double"))
        .select(
            utc_day("usage_ts").alias("usage_day"),
            cost,
            (
                avg(cost).over(history_window)
                + slope * (col("x") - avg("x").over(history_window))
            ).alias("line"),
            lag(cost).over(day_window).alias("naive"),
        )
        .filter(col("line").isNotNull())
    )
    return predictions.groupBy("usage_day").agg(
        count("*").alias("trials"),
        avg(F.abs(col("line") - cost)).alias("line_mae"),
        avg(F.abs(col("naive") - cost)).alias("naive_mae"),
    )


def project_month_end(billed: DataFrame) -> DataFrame:
    """Return each resource group's month-to-date cost and a month-end projection from its daily cost trend.

    Days without billing lines count as zero. They contribute nothing to the cost sums, and the mean and sum of
    squared deviations of consecutive days have closed forms, so the regression needs no gap filling.
    """
    as_of, cost = col("as_of"), col("cost")
    group_stats = (
        deduplicate_lines(billed, "resource_group")
        .withColumn("as_of", high_water_mark(billed, "usage_day"))
        .withColumn("x", datediff("usage_day", as_of).cast("double"))
        .withColumn("this_month", when(col("usage_day") >= trunc(as_of, "month"), cost))
        .groupBy("resource_group", "as_of")
        .agg(
            sum_or_zero("this_month").alias("month_to_date"),
            (1 - F.min("x")).alias("days"),
            F.sum(cost).alias("sum_y"),
            F.sum(col("x") * cost).alias("sum_xy"),
        )
    )
    days = col("days")
    mean_x = (1 - days) / 2
    sxx = days * (days * days - 1) / 12
    slope = zeroifnull(try_divide(col("sum_xy") - mean_x * col("sum_y"), sxx))
    days_ahead = array_remove(sequence(lit(0), datediff(last_day(as_of), as_of)), 0)

    def add_daily_forecast(acc: Column, x: Column) -> Column:
        return acc + greatest(col("sum_y") / days + slope * (x - mean_x), lit(0.0))

    projected = aggregate(days_ahead, "month_to_date", add_daily_forecast)
    return group_stats.select(
        "resource_group", "as_of", "month_to_date", projected.alias("projected_cost")
    )
