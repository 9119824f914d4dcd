"""Daily spending limits and breach alerts per account. An *account* is a subscription and currency pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from costlake.functions.amounts import total, sum_sql
from costlake.functions.paths import extract_subscription
from costlake.operators.billing import deduplicate_lines
from costlake.operators.relational import null_safe_join

ACCOUNT_DAY_KEY_COLUMNS = ("subscription_id", "currency", "usage_day")
LIMIT_FACTOR = 1.2
BASELINE_DAYS = 14


def compute_daily_limits(
    billed: DataFrame, factor: float = LIMIT_FACTOR, days: int = BASELINE_DAYS
) -> DataFrame:
    """Return ``factor`` times each account's mean daily cost over the preceding ``days`` as its limit, if positive."""
    subscription = coalesce(extract_subscription(col("resource_id")), lit(""))
    lines = deduplicate_lines(billed, "resource_id", "currency").withColumn(
        "subscription_id", subscription
    )
    daily_costs = lines.groupBy(*ACCOUNT_DAY_KEY_COLUMNS).agg(
        total("cost").alias("cost")
    )
    following_days = sequence(date_add("usage_day", 1), date_add("usage_day", days))
    baselines = daily_costs.withColumn("usage_day", explode(following_days)).groupBy(
        *ACCOUNT_DAY_KEY_COLUMNS
    )
    return baselines.agg((factor * total("cost") / days).alias("daily_limit")).filter(
        "daily_limit > 0"
    )


def compute_running_spend(readings: DataFrame) -> DataFrame:
    """Compute each account's ``spend`` at every minute with a reading, summing each path's latest cost that day.

    ``readings`` has one cost per resource path, currency and minute. Each reading adds its cost and subtracts the
    previous one, so the partitions of both windows hold at most one row per minute of a day, regardless of how many
    resources an account has.
    """
    previous_cost = lag("cost").over(
        Window.partitionBy("resource_path", "currency", "usage_day").orderBy("usage_ts")
    )
    with_previous = readings.withColumns(
        {
            "subscription_id": extract_subscription(col("resource_path")),
            "previous": previous_cost,
        }
    )
    amounts = with_previous.withColumn(
        "amount", explode(array("cost", -col("previous")))
    )
    deltas = amounts.groupBy(*ACCOUNT_DAY_KEY_COLUMNS, "usage_ts").agg(
        total("amount").alias("change")
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(ACCOUNT_DAY_KEY_COLUMNS)} ORDER BY usage_ts)"
    )
    return deltas.select(
        *ACCOUNT_DAY_KEY_COLUMNS,
        "usage_ts",
        expr(sum_sql("change", over_clause)).alias("spend"),
    )


def alerts(spend: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each account's final daily spend and limit, and the time and spend when first strictly above the limit."""
    breach_ts = when(col("spend") > col("daily_limit"), col("usage_ts"))
    return (
        null_safe_join(spend, limits, ACCOUNT_DAY_KEY_COLUMNS, "left")
        .groupBy(*ACCOUNT_DAY_KEY_COLUMNS)
        .agg(
            max_by("spend", "usage_ts").alias("day_spend"),
            F.max("daily_limit").alias("daily_limit"),
            F.min(breach_ts).alias("alert_ts"),
            min_by("spend", breach_ts).alias("alert_spend"),
        )
    )
