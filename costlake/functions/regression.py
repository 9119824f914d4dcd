"""Least-squares linear regression as aggregate expressions, so a single ``groupBy`` fits every group."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_slope,
    try_divide,
    when,
)


def linear_fit_predict(x: Column, y: Column, target_x: Column) -> Column:
    """Return an aggregate that fits a least-squares line per group and predicts y at ``target_x``.

    The result is null with fewer than two points, and the mean of y if x is constant. To exclude a row, set both x
    and y to null. Measure x from a nearby origin, since raw epoch seconds waste most of a double's precision.
    """
    slope = when(F.max(x) > F.min(x), regr_slope(y, x)).otherwise(0.0)
    return when(count(y) >= 2, avg(y) + slope * (target_x - avg(x)))


def regression_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return one point's contribution to the regression's sufficient statistics, which are additive across batches."""
    return {
        "points": lit(1).cast("long"),
        "sum_x": x,
        "sum_y": y,
        "sum_xx": x * x,
        "sum_xy": x * y,
    }


def predict_from_sums(target_x: Column) -> Column:
    """Predict like ``linear_fit_predict``, but from a row of summed ``regression_terms`` columns."""
    num_points = col("points")
    mean_x = col("sum_x") / num_points
    mean_y = col("sum_y") / num_points
    centered_sum_xx = col("sum_xx") - mean_x * col("sum_x")
    slope = coalesce(
        try_divide(col("sum_xy") - mean_x * col("sum_y"), centered_sum_xx), lit(0.0)
    )
    return when(num_points >= 2, mean_y + slope * (target_x - mean_x))
