"""Data quality checks for polled cost data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from costlake.functions.amounts import sum_or_zero
from costlake.functions.times import DAY, utc_day
from costlake.model import POLL_SECONDS, RESOURCE_KEY_COLUMNS
from costlake.operators.billing import day_costs
from costlake.operators.closes import daily_close
from costlake.operators.relational import get_max_row_per_key
from costlake.operators.skew import lookup_join
from costlake.operators.snapshots import SNAPSHOT_IDENTITY
from costlake.sources.folders import materialize

_POLLS_PER_DAY = DAY // POLL_SECONDS


def find_name_collisions(snapshots: DataFrame) -> DataFrame:
    """Find names shared by multiple paths and count the minutes in which their landing files overwrote each other."""
    path = col("resource_path")
    collisions = (
        snapshots.select("resource_path", *RESOURCE_KEY_COLUMNS)
        .distinct()
        .groupBy("resource_name")
        .agg(
            count_distinct(path).alias("paths"),
            count_distinct(struct("subscription_id", "resource_group")).alias(
                "resources"
            ),
        )
        .filter(col("paths") > 1)
    )
    snapshot_paths = snapshots.select("resource_name", "usage_ts", path)
    return (
        lookup_join(snapshot_paths, materialize(collisions), ["resource_name"], "inner")
        .groupBy(*collisions.columns, "usage_ts")
        .agg((F.min(path) != F.max(path)).alias("is_contested"))
        .groupBy(*collisions.columns)
        .agg(count_if("is_contested").alias("contested_minutes"))
    )


def find_conflicting_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find resource paths reported with more than one distinct cost for the same minute."""
    costs = (
        snapshots.select(col("resource_path").alias("resource_id"), "usage_ts", "cost")
        .dropna()
        .distinct()
    )
    minute_stats = costs.groupBy("resource_id", "usage_ts").agg(
        count("*").alias("cost_values"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
    )
    return minute_stats.filter(col("cost_values") > 1)


def compute_poll_completeness(snapshots: DataFrame) -> DataFrame:
    """Compare delivered and expected resource counts for every scheduled poll.

    Each resource increments the expected count at its first poll and decrements it after its last, so a running
    sum over the schedule avoids a range join.
    """
    poll_index = floor(unix_seconds("usage_ts") / POLL_SECONDS)
    daily_polls = snapshots.groupBy(*RESOURCE_KEY_COLUMNS, utc_day("usage_ts")).agg(
        collect_set(poll_index).alias("polls")
    )
    resource_window = Window.partitionBy(*RESOURCE_KEY_COLUMNS)
    poll_bounds = {
        "first": F.min(array_min("polls")).over(resource_window),
        "last": F.max(array_max("polls")).over(resource_window),
    }
    poll_counts = (
        daily_polls.withColumns(poll_bounds)
        .withColumn("poll", explode("polls"))
        .groupBy("poll")
        .agg(
            count("*").alias("delivered"),
            count_if(col("poll") == col("first")).alias("started"),
            count_if(col("poll") == col("last")).alias("ended"),
        )
    )
    return _expand_to_poll_schedule(poll_counts).withColumn(
        "completeness", try_divide("delivered", "expected")
    )


def _expand_to_poll_schedule(poll_counts: DataFrame) -> DataFrame:
    """Gap-fill the counts to one row per scheduled poll. The unpartitioned window holds at most 288 rows per day."""
    poll_window = Window.orderBy("poll")
    intervals = poll_counts.withColumns(
        {
            "alive_after": F.sum(col("started") - col("ended")).over(poll_window),
            "until": coalesce(lead("poll").over(poll_window) - 1, "poll"),
        }
    )
    # Fill gaps in one-day chunks so an outlier date centuries away cannot cause an oversized array or a skewed task.
    daily_chunks = intervals.withColumn(
        "start", explode(sequence("poll", "until", lit(_POLLS_PER_DAY)))
    )
    chunk_polls = sequence("start", least("until", col("start") + _POLLS_PER_DAY - 1))
    has_rows = col("step") == col("poll")
    schedule = daily_chunks.repartition("start").withColumn(
        "step", explode(chunk_polls)
    )
    return schedule.select(
        timestamp_seconds(col("step") * POLL_SECONDS).alias("poll_ts"),
        (col("alive_after") + when(has_rows, col("ended")).otherwise(0)).alias(
            "expected"
        ),
        when(has_rows, col("delivered")).otherwise(0).alias("delivered"),
    )


def compute_closing_gap(snapshots: DataFrame) -> DataFrame:
    """Compare each day's cost at its last poll with the sum of its closes, and summarize the closes that poll missed."""
    closes = materialize(daily_close(snapshots).select("usage_day", "close_ts", "cost"))
    # Small enough to broadcast: one row per day.
    last_polls = broadcast(
        closes.groupBy("usage_day").agg(F.max("close_ts").alias("last_poll_ts"))
    )
    last_poll_totals = (
        snapshots.join(last_polls, col("usage_ts") == col("last_poll_ts"))
        .select("usage_day", "last_poll_ts", *SNAPSHOT_IDENTITY)
        .distinct()
        .groupBy("usage_day", "last_poll_ts")
        .agg(sum_or_zero("cost").alias("last_poll_cost"))
    )
    is_missed = col("close_ts") < col("last_poll_ts")
    close_totals = (
        closes.join(last_polls, "usage_day")
        .withColumn("missed_cost", when(is_missed, col("cost")))
        .groupBy("usage_day")
        .agg(
            sum_or_zero("cost").alias("closes_cost"),
            count_if(is_missed).alias("missed_resources"),
            sum_or_zero("missed_cost").alias("missed_cost"),
        )
    )
    return last_poll_totals.join(close_totals, "usage_day")


def reconcile_with_billing(
    snapshots: DataFrame, billing: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare the last polled cost with the billed cost per resource path and day, for days covered by both sources."""
    join_keys = ["resource_path", "usage_day"]
    valid_snapshots = snapshots.select(
        "resource_path", utc_day("usage_ts").alias("usage_day"), "usage_ts", "cost"
    ).dropna()
    polled = get_max_row_per_key(
        valid_snapshots, join_keys, ["usage_ts", "cost"]
    ).select(*join_keys, col("cost").alias("polled_cost"))
    billed = day_costs(billing).withColumnsRenamed(
        {"resource_id": "resource_path", "day_cost": "billed_cost"}
    )
    joined = materialize(polled.join(billed, join_keys, "full"))

    polled_cost = col("polled_cost")
    billed_cost = col("billed_cost")
    coverage = joined.groupBy("usage_day").agg(
        least(count(polled_cost), count(billed_cost)).alias("both")
    )
    match_status = (
        when(billed_cost.isNull(), "polled_only")
        .when(polled_cost.isNull(), "billed_only")
        .when(
            F.abs(polled_cost - billed_cost) <= tolerance * F.abs(billed_cost), "match"
        )
        .otherwise("differs")
    )
    # Small enough to broadcast: one row per day.
    comparable = joined.join(
        broadcast(coverage.filter("both > 0")), "usage_day", "left_semi"
    )
    return comparable.select(*joined.columns, match_status.alias("verdict"))
