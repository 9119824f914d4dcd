"""Daily closes (the last snapshot per resource and day) and the aggregations derived from them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    grouping_id,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    zeroifnull,
)

from costlake.functions.amounts import total
from costlake.functions.times import utc_day
from costlake.model import RESOURCE_KEY_COLUMNS
from costlake.operators.relational import (
    get_max_row_per_key,
    high_water_mark,
    null_safe_join,
)
from costlake.operators.star import get_min_key_per_resource

RESOURCE_DAY = (*RESOURCE_KEY_COLUMNS, "usage_day")
RESTATEMENT_METADATA_COLUMNS = ("first_partition", "last_partition", "revisions")
ROLLUP_LEVELS = ("currency", "subscription_id", "resource_group", "provider")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_close(snapshots: DataFrame) -> DataFrame:
    """Return the last snapshot per resource and UTC day. Duplicate input rows affect only the ``snapshots`` count."""
    candidates = snapshots.select(
        *RESOURCE_KEY_COLUMNS,
        utc_day("usage_ts").alias("usage_day"),
        col("usage_ts").alias("close_ts"),
        "cost",
        "provider",
        "currency",
    )
    return get_max_row_per_key(
        candidates,
        RESOURCE_DAY,
        ["close_ts", "cost", "provider", "currency"],
        snapshots=count("*"),
    )


def aggregate_cost_by(closes: DataFrame, group_column: str) -> DataFrame:
    """Sum cost by resource group or name, matching the standard reports without building the star schema.

    In those reports an inactive resource's tombstone contributes 0.0, which matters only when all other costs
    are null. Scans the input twice.
    """
    resource_totals = closes.groupBy(*RESOURCE_KEY_COLUMNS).agg(
        total("cost").alias("cost"), F.max("close_ts").alias("last_ts")
    )
    tombstone_cost = when(col("last_ts") < high_water_mark(closes, "close_ts"), 0.0)
    costs = resource_totals.withColumn("cost", coalesce("cost", tombstone_cost))
    return costs.groupBy(group_column).agg(total("cost").alias("total_cost"))


def compute_closes_per_ingest_day(snapshots: DataFrame) -> DataFrame:
    """Compute the close per resource and usage day separately for each ingest day."""
    key_columns = [*RESOURCE_DAY, "partition_date"]
    candidates = snapshots.withColumn(
        "usage_day", utc_day("usage_ts")
    ).withColumnRenamed("usage_ts", "close_ts")
    return get_max_row_per_key(
        candidates.select(*key_columns, "close_ts", "cost"),
        key_columns,
        ["close_ts", "cost"],
    )


def merge_daily_closes(closes: DataFrame, partition_date: date | None) -> DataFrame:
    """Merge stored closes with one ingest day's incoming closes, which are identified by a null ``revisions``.

    A stored close is replaced only by a strictly greater ``(close_ts, cost)``, so the merge is idempotent.
    """
    close = struct("close_ts", "cost")
    is_stored = col("revisions").isNotNull()
    merged = closes.groupBy(*RESOURCE_DAY).agg(
        F.max(close).alias("best"),
        F.max(when(is_stored, close)).alias("stored"),
        *(F.max(name).alias(name) for name in RESTATEMENT_METADATA_COLUMNS),
    )
    ingest_date = lit(partition_date).cast("date")
    is_unchanged = col("best").eqNullSafe(col("stored"))
    is_revised = ~is_unchanged & ~col("last_partition").eqNullSafe(ingest_date)
    return merged.select(
        *RESOURCE_DAY,
        "best.*",
        when(is_stored, col("first_partition"))
        .otherwise(ingest_date)
        .alias("first_partition"),
        when(is_unchanged, col("last_partition"))
        .otherwise(ingest_date)
        .alias("last_partition"),
        zeroifnull(col("revisions") + is_revised.cast("long")).alias("revisions"),
    )


def compute_presence_periods(closes: DataFrame) -> DataFrame:
    """Group each resource's closes into periods of consecutive days with the same provider and currency.

    Each window partition holds one row per day for a single resource. Scans the input twice.
    """
    resource_window = Window.partitionBy(*RESOURCE_KEY_COLUMNS).orderBy("usage_day")
    expected_next = struct(
        date_add("usage_day", 1).alias("usage_day"), "provider", "currency"
    )
    continues_period = (
        lag(expected_next)
        .over(resource_window)
        .eqNullSafe(struct("usage_day", "provider", "currency"))
    )
    periods = (
        closes.withColumn("starts", (~continues_period).cast("int"))
        .withColumn("period_number", F.sum("starts").over(resource_window).cast("int"))
        .groupBy(*RESOURCE_KEY_COLUMNS, "period_number", "provider", "currency")
        .agg(
            F.min("usage_day").alias("valid_from"),
            F.max("usage_day").alias("valid_to"),
            total("cost").alias("total_cost"),
        )
    )
    is_current = col("valid_to") == high_water_mark(closes, "usage_day")
    return periods.select(
        *periods.columns[:-1], is_current.alias("is_current"), "total_cost"
    )


def aggregate_cost_by_dimension(closes: DataFrame, resources: DataFrame) -> DataFrame:
    """Sum cost per dimension row. The dimension may be stale, so unmatched closes are grouped under a null key."""
    resource_totals = (
        null_safe_join(
            closes, get_min_key_per_resource(resources), RESOURCE_KEY_COLUMNS, "left"
        )
        .groupBy("resource_key")
        .agg(count("*").alias("closes"), total("cost").alias("total_cost"))
    )
    resource_names = resources.select("resource_key", "resource_name")
    return resource_names.join(resource_totals, "resource_key", "full").fillna(
        0, ["closes"]
    )


def get_top_resources_per_group(closes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the highest-cost resources per group and day, along with the group total. Scans the input twice.

    Spark applies the rank filter within each task before the shuffle, so a skewed group shuffles only ``top_n``
    rows per task.
    """
    group_columns = ("resource_group", "usage_day")
    closes_with_cost = closes.filter(col("cost").isNotNull())
    rank_window = Window.partitionBy(*group_columns).orderBy(
        desc("cost"), "resource_name", "subscription_id"
    )
    top_resources = closes_with_cost.withColumn(
        "cost_rank", row_number().over(rank_window)
    ).filter(col("cost_rank") <= top_n)
    group_totals = closes_with_cost.groupBy(*group_columns).agg(
        total("cost").alias("group_cost")
    )
    return null_safe_join(top_resources, group_totals, group_columns).select(
        *group_columns,
        "cost_rank",
        "subscription_id",
        "resource_name",
        "cost",
        "group_cost",
    )


def rollup(closes: DataFrame) -> DataFrame:
    """Roll up totals by currency, subscription, resource group and provider; ``depth`` identifies the level."""
    resource_totals = closes.groupBy(*ROLLUP_LEVELS, "resource_name").agg(
        count("*").alias("closes"), total("cost").alias("cost")
    )
    grouping_sets = [ROLLUP_LEVELS[: depth + 1] for depth in range(len(ROLLUP_LEVELS))]
    totals = (
        resource_totals.withColumn("resource", struct(*RESOURCE_KEY_COLUMNS))
        .groupingSets(grouping_sets, *ROLLUP_LEVELS)
        .agg(
            (len(grouping_sets) - 1 - bit_count(grouping_id())).alias("depth"),
            F.sum("closes").alias("closes"),
            count_distinct("resource").alias("resources"),
            total("cost").alias("total_cost"),
        )
    )
    return totals.select("depth", *ROLLUP_LEVELS, "closes", "resources", "total_cost")


def compute_cost_quantiles(closes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate cost quantiles per provider and currency, with a rank error of at most ``1 / accuracy``."""
    stats = (
        closes.filter(col("cost").isNotNull())
        .groupBy("provider", "currency")
        .agg(
            count("*").alias("closes"),
            percentile_approx("cost", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return stats.withColumns(quantile_columns).drop("quantiles")
