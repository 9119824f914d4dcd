"""Least absolute deviations (LAD) trend lines, which are robust to one-off spikes.

For a given slope, the optimal intercept is the median residual, and the resulting loss is a convex function of
the slope. The loss decreases as long as the points above the median are later in time than those below it, so
bisection finds the minimum. The search runs on each resource's array of daily costs, whose size is bounded by
the number of calendar days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    lit,
    log2,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from costlake.operators.billing import day_costs, sorted_median
from costlake.operators.relational import with_column_evaluated_once

# The fitted loss exceeds the optimum by at most this fraction of the sum of absolute daily costs.
PRECISION = 1e-5


def fit_robust_trends(billed: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit the level on the last billed day and the daily slope for each resource billed on ``min_days`` or more."""
    last_day = col("last_day")
    resource_series = (
        day_costs(billed)
        .groupBy("resource_id")
        .agg(
            count("*").alias("days_billed"),
            F.max("usage_day").alias("last_day"),
            collect_list(struct("usage_day", "day_cost")).alias("days"),
        )
        .filter(col("days_billed") >= min_days)
        .withColumn(
            "xs",
            transform(
                "days.usage_day", lambda day: datediff(day, last_day).cast("double")
            ),
        )
        .withColumn("ys", col("days.day_cost"))
    )
    xs = col("xs")
    ys = col("ys")
    slope = col("daily_slope")
    intercept = sorted_median(_sorted_residuals(xs, ys, slope)["residual"])
    fitted = with_column_evaluated_once(
        resource_series, "daily_slope", _find_best_slope(xs, ys)
    )
    return fitted.select(
        "resource_id", "days_billed", last_day, intercept.alias("last_level"), slope
    )


def _sorted_residuals(xs: Column, ys: Column, slope: Column) -> Column:
    return sort_array(
        zip_with(
            xs, ys, lambda x, y: struct((y - slope * x).alias("residual"), x.alias("x"))
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _slope_descent_direction(xs: Column, ys: Column, slope: Column) -> Column:
    """Return a positive value if a larger slope fits better, or a negative value if a smaller one does."""
    median_rank = (size(xs) - 1) / 2
    ranked_xs = _sorted_residuals(xs, ys, slope)["x"]
    return _array_sum(
        transform(ranked_xs, lambda x, rank: x * signum(rank - median_rank))
    )


def _find_best_slope(xs: Column, ys: Column) -> Column:
    # Some optimal line passes through two points at least a day apart, so the cost range bounds the slope.
    max_slope = array_max(ys) - array_min(ys)
    num_steps = ceil(log2((1 - _array_sum(xs)) / PRECISION)).cast("int")

    def bisect_slope(slope: Column, step: Column) -> Column:
        return slope + signum(
            _slope_descent_direction(xs, ys, slope)
        ) * max_slope / F.pow(2.0, step)

    return aggregate(sequence(lit(1), num_steps), lit(0.0), bisect_slope)
