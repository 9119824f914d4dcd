"""A global model that predicts the next day's billed cost for every resource.

The model predicts the change from the previous day's cost, using the differences between that cost and several
rolling medians. It has no intercept, so it is scale-invariant across resources and predicts the previous day's
cost when all coefficients are zero.
"""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    weekday,
    when,
    zeroifnull,
)

from costlake.operators.billing import day_costs, preceding_days_window, sorted_median
from costlake.operators.relational import high_water_mark

FEATURES = ("to_week", "to_like_days", "to_weekday", "first_cost")
TEST_DAYS = 14

_HISTORY_DAYS = 28
_IRLS_ITERATIONS = 3


def build_examples(billed: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Build an example per resource and day that directly follows a billed day, with features from earlier days only.

    ``is_test`` flags the examples in the last ``test_days`` calendar days.
    """
    day = col("usage_day")
    previous_cost = col("previous_cost")
    history = collect_list(struct("usage_day", "day_cost")).over(
        preceding_days_window(_HISTORY_DAYS)
    )
    last_day = high_water_mark(billed.dropna(subset="resource_id"), "usage_day")

    def compute_median_delta(is_comparable: Callable[[Column], Column]) -> Column:
        comparable = F.filter(
            "history", lambda entry: is_comparable(entry["usage_day"])
        )
        # Zero cost on the previous day means the resource was shut down, so it does not revert to the median.
        return zeroifnull(
            when(
                previous_cost != 0,
                sorted_median(sort_array(comparable["day_cost"])) - previous_cost,
            )
        )

    def is_recent_same_day_type(past_day: Column) -> Column:
        return (datediff(day, past_day) <= 14) & (
            _is_weekend(past_day) == _is_weekend(day)
        )

    return (
        day_costs(billed)
        .withColumns(
            {
                "history": history,
                "previous_cost": F.max("day_cost").over(preceding_days_window(1)),
            }
        )
        .filter(previous_cost.isNotNull())
        .select(
            "resource_id",
            day,
            col("day_cost").alias("actual_cost"),
            previous_cost,
            (datediff(last_day, day) < test_days).alias("is_test"),
            compute_median_delta(lambda past_day: datediff(day, past_day) <= 7).alias(
                "to_week"
            ),
            compute_median_delta(is_recent_same_day_type).alias("to_like_days"),
            compute_median_delta(
                lambda past_day: weekday(past_day) == weekday(day)
            ).alias("to_weekday"),
            when(size("history") == 1, previous_cost)
            .otherwise(0.0)
            .alias("first_cost"),
        )
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a least absolute deviations model using iteratively reweighted least squares (IRLS)."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = examples.select(
        *FEATURES,
        "previous_cost",
        (col("actual_cost") - col("previous_cost")).alias("move")
    )
    # An all-zero row has no residual under any model, and lets the solver run before there is any history.
    zero_row = examples.sparkSession.range(1).select(
        *(lit(0.0).alias(name) for name in labelled.columns)
    )
    assembled = assembler.transform(labelled.unionByName(zero_row))

    regression = LinearRegression(
        labelCol="move",
        predictionCol="predicted_move",
        weightCol="weight",
        fitIntercept=False,
        solver="normal",
    )
    abs_error = F.abs(col("move") - col("predicted_move"))
    weight = 1 / greatest(abs_error, 0.02 * F.abs("previous_cost"), lit(1e-6))
    predictions = assembled.withColumn("predicted_move", col("to_like_days"))
    for _ in range(_IRLS_ITERATIONS):
        model = regression.fit(
            predictions.withColumn("weight", weight).drop("predicted_move")
        )
        predictions = model.transform(assembled)
    return PipelineModel([assembler, model])


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the model's ``predicted_cost`` for each example."""
    predicted_cost = (col("previous_cost") + col("predicted_move")).alias(
        "predicted_cost"
    )
    return model.transform(examples).select(
        "resource_id", "usage_day", "actual_cost", "previous_cost", predicted_cost
    )


def _is_weekend(day: Column) -> Column:
    return weekday(day) >= 5
