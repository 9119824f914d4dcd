"""Transformations for daily billing files. Each line is a daily amount, and lines with different ids are additive.

Every window here runs on data aggregated to one row per day, month or currency, regardless of the number of lines.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    lag,
    lead,
    lit,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from costlake.functions.amounts import finite_or_null, total, sum_or_zero
from costlake.functions.paths import extract_provider, extract_subscription
from costlake.functions.records import (
    WIRE_FIELDS,
    is_non_blank,
    parse_json_object,
    record_columns,
)
from costlake.functions.times import midnight, parse_compact_day, utc_day
from costlake.operators.ordering import with_running_sums
from costlake.operators.relational import with_column_evaluated_once
from costlake.sources.folders import materialize

EXPORT_COLUMNS = (
    "export_id",
    "export_file",
    "usage_ts",
    "cost",
    "resource_group",
    "resource_path",
    "currency",
)
LIFETIME_BUCKETS = {"day": 1, "week": 7, "month": 31}

_LINE_FIELDS = f"_id: struct<`$oid`: string>, {WIRE_FIELDS}"
# Round shares to this many decimals so that floating-point error cannot affect a comparison.
_SHARE_DECIMALS = 12


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank billing file lines into typed columns, with ``is_record`` flagging those that parsed."""
    text = col("line_text")
    record = col("_record")
    columns = record_columns(record)
    return with_column_evaluated_once(
        lines.filter(is_non_blank(text)),
        "_record",
        parse_json_object(text, _LINE_FIELDS),
    ).select(
        record["_id"]["$oid"].alias("export_id"),
        "export_file",
        midnight(parse_compact_day(columns["usage_date"])).alias("usage_ts"),
        columns["pre_tax_cost"].alias("cost"),
        columns["resource_group"].alias("resource_group"),
        columns["resource_id"].alias("resource_path"),
        columns["currency"].alias("currency"),
        text.alias("line"),
        record.isNotNull().alias("is_record"),
    )


def filter_dated_lines(exports: DataFrame) -> DataFrame:
    """Return the export rows with a valid date, parsed into ``usage_day``. Duplicates are retained."""
    parsed = with_column_evaluated_once(
        exports, "usage_day", parse_compact_day(col("usage_date"))
    )
    return parsed.filter(col("usage_day").isNotNull())


def filter_billed_lines(exports: DataFrame) -> DataFrame:
    """Return the export rows with a valid date and finite ``cost``. Duplicates remain until ``deduplicate_lines``."""
    return filter_dated_lines(
        exports.withColumn("cost", finite_or_null(col("pre_tax_cost"))).dropna(
            subset="cost"
        )
    )


def billed_lines_from_files(loaded_lines: DataFrame) -> DataFrame:
    """Like ``filter_billed_lines``, for loaded billing files. Ids can be missing, so a row hash is used instead."""
    derived_columns = {
        "export_id": sha2(to_json(struct(*EXPORT_COLUMNS)), 256),
        "usage_day": utc_day("usage_ts"),
    }
    lines = loaded_lines.dropna(subset=["usage_ts", "cost"]).withColumns(
        derived_columns
    )
    return lines.withColumnRenamed("resource_path", "resource_id")


def deduplicate_lines(billed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate billed lines. Rows sharing an id are identical, so only the required ``columns`` are shuffled."""
    return billed.select("export_id", "usage_day", "cost", *columns).distinct()


def day_costs(billed: DataFrame) -> DataFrame:
    """Sum the billed cost per resource and day."""
    lines = deduplicate_lines(billed.dropna(subset="resource_id"), "resource_id")
    return lines.groupBy("resource_id", "usage_day").agg(
        total("cost").alias("day_cost")
    )


def daily_group_costs(billed: DataFrame) -> DataFrame:
    """Sum the billed cost per resource group and day."""
    lines = deduplicate_lines(billed, "resource_group")
    return lines.groupBy("resource_group", "usage_day").agg(
        total("cost").alias("day_cost")
    )


def preceding_days_window(days: int) -> WindowSpec:
    """Return a per-resource window over the given number of calendar days before the current row."""
    return (
        Window.partitionBy("resource_id")
        .orderBy(unix_date("usage_day"))
        .rangeBetween(-days, -1)
    )


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower = shiftright(size(values) - 1, 1)
    upper = shiftright(size(values), 1)
    return (get(values, lower) + get(values, upper)) / 2


def monthly_cost(billed: DataFrame) -> DataFrame:
    """Sum the cost per subscription, currency and calendar month, with a month-over-month comparison."""
    account_keys = ("subscription_id", "currency")
    subscription = coalesce(extract_subscription(col("resource_id")), lit(""))
    monthly_totals = (
        deduplicate_lines(billed, "resource_id", "currency")
        .withColumns(
            {
                "subscription_id": subscription,
                "month_start": trunc("usage_day", "month"),
            }
        )
        .groupBy(*account_keys, "month_start")
        .agg(
            total("cost").alias("total_cost"),
            count_distinct("resource_id").alias("resources"),
        )
    )
    window = Window.partitionBy(*account_keys).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    with_previous = monthly_totals.withColumn(
        "previous_cost", when(is_consecutive, lag("total_cost").over(window))
    )
    return with_previous.withColumn(
        "cost_ratio", try_divide("total_cost", "previous_cost")
    )


def compute_cost_concentration(
    billed: DataFrame, major_share: float = 0.8
) -> DataFrame:
    """Rank resources by descending cost with their cumulative share, flagging those needed to reach ``major_share``."""
    totals = materialize(
        deduplicate_lines(billed.dropna(subset="resource_id"), "resource_id")
        .groupBy("resource_id")
        .agg(total("cost").alias("total_cost"))
        .filter(col("total_cost") > 0)
    )
    # Sum in ascending order so tiny costs are not lost to rounding. The share is then monotonic and ends at exactly 1.
    cost = col("total_cost")
    cheapest_first = ["total_cost", desc("resource_id")]
    running_totals = with_running_sums(
        totals, cheapest_first, tail_rows=lit(1), tail_cost=cost
    )
    row_count = totals.select(count("*")).scalar()
    grand_total = totals.select(total("total_cost")).scalar()
    preceding_share = F.round(1 - col("tail_cost") / grand_total, _SHARE_DECIMALS)
    return running_totals.select(
        "resource_id",
        cost,
        (row_count + 1 - col("tail_rows")).alias("cost_rank"),
        (1 - (col("tail_cost") - cost) / grand_total).alias("cumulative_share"),
        (preceding_share < major_share).alias("is_major"),
    )


def cost_by_lifetime(billed: DataFrame) -> DataFrame:
    """Count resources and sum cost per provider, currency and lifetime bucket (first to last billed day, inclusive)."""
    resources = (
        deduplicate_lines(
            billed.dropna(subset="resource_id"), "resource_id", "currency"
        )
        .groupBy("resource_id", "currency")
        .agg(
            F.min("usage_day").alias("first_day"),
            F.max("usage_day").alias("last_day"),
            total("cost").alias("cost"),
        )
    )
    resource_window = Window.partitionBy("resource_id")
    lifetime_days = (
        datediff(
            F.max("last_day").over(resource_window),
            F.min("first_day").over(resource_window),
        )
        + 1
    )
    buckets = (
        when(col("days") <= max_days, label)
        for label, max_days in LIFETIME_BUCKETS.items()
    )
    return (
        resources.withColumns(
            {"days": lifetime_days, "provider": extract_provider(col("resource_id"))}
        )
        .groupBy(
            "provider", "currency", coalesce(*buckets, lit("longer")).alias("lifetime")
        )
        .agg(count("*").alias("resources"), total("cost").alias("total_cost"))
    )


def daily_change(billed: DataFrame) -> DataFrame:
    """Break down the day-over-day change into added, dropped and retained resources."""
    day = col("usage_day")
    resource_window = Window.partitionBy("resource_id").orderBy(day)
    has_previous_day = lag(day).over(resource_window) == date_sub(day, 1)
    has_next_day = lead(day).over(resource_window) == date_add(day, 1)
    amounts = {
        "added": when(has_previous_day, None).otherwise(col("day_cost")),
        "kept": when(has_previous_day, col("day_cost")),
        "kept_previous": when(has_previous_day, lag("day_cost").over(resource_window)),
        "leaving": when(has_next_day, None).otherwise(col("day_cost")),
    }
    daily_totals = (
        day_costs(billed)
        .withColumns(amounts)
        .groupBy("usage_day")
        .agg(
            *(count(name).alias(f"{name}_resources") for name in amounts),
            *(sum_or_zero(name).alias(f"{name}_cost") for name in amounts),
        )
    )
    # Resources marked "leaving" count as dropped on the next day. The first day has no previous day and is excluded.
    date_window = Window.orderBy("usage_day")
    return (
        fill_missing_days(daily_totals)
        .select(
            "usage_day",
            "added_resources",
            lag("leaving_resources").over(date_window).alias("dropped_resources"),
            "kept_resources",
            "added_cost",
            lag("leaving_cost").over(date_window).alias("dropped_cost"),
            "kept_cost",
            "kept_previous_cost",
        )
        .dropna(subset="dropped_resources")
    )


def fill_missing_days(df: DataFrame, *keys: str) -> DataFrame:
    """Add a zero-filled row for every missing ``usage_day`` between each key's first and last day."""
    day = col("usage_day")
    fill_end = coalesce(
        date_sub(lead(day).over(Window.partitionBy(*keys).orderBy(day)), 1), day
    )
    exploded = df.withColumn("_until", fill_end).withColumn(
        "_day", explode(sequence(day, "_until"))
    )
    measures = [name for name in df.columns if name not in (*keys, "usage_day")]
    values = [
        when(col("_day") == day, col(name)).otherwise(0).alias(name)
        for name in measures
    ]
    return exploded.select(*keys, col("_day").alias("usage_day"), *values)


def rolling_group_cost(billed: DataFrame) -> DataFrame:
    """Return a gap-filled daily series per resource group, with rolling seven-day and month-to-date totals."""
    daily_costs = fill_missing_days(daily_group_costs(billed), "resource_group")
    week_window = (
        Window.partitionBy("resource_group").orderBy("usage_day").rowsBetween(-6, 0)
    )
    month_window = Window.partitionBy(
        "resource_group", trunc("usage_day", "month")
    ).orderBy("usage_day")
    return daily_costs.withColumns(
        {
            "week_cost": F.sum("day_cost").over(week_window),
            "month_to_date": F.sum("day_cost").over(month_window),
        }
    )


def detect_spikes(
    billed: DataFrame, baseline_days: int = 14, min_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Return the days on which a resource cost more than ``factor`` times the median of its preceding days."""
    recent_costs = sort_array(
        collect_list("day_cost").over(preceding_days_window(baseline_days))
    )
    baseline = col("baseline_cost")
    return (
        day_costs(billed)
        .withColumn("recent", recent_costs)
        .withColumns(
            {
                "baseline_days": size("recent"),
                "baseline_cost": sorted_median(col("recent")),
            }
        )
        .filter(
            (col("baseline_days") >= min_days)
            & (baseline > 0)
            & (col("day_cost") > factor * baseline)
        )
        .drop("recent")
    )


def estimate_resource_counts(
    exports: DataFrame, trailing_days: int = 30, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the distinct billed resources per day, over a ``trailing_days`` rolling window and cumulatively.

    Each day is aggregated into a theta sketch of ``2 ** sketch_bits`` hashes, with a standard error below 1% by
    default. Only sketches are shuffled, and their unions are unaffected by row order or duplicates.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    sketch = theta_sketch_agg(xxhash64("resource_id"), sketch_bits).alias("sketch")
    daily_sketches = (
        filter_dated_lines(exports.dropna(subset="resource_id"))
        .groupBy("usage_day")
        .agg(sketch)
    )

    def estimate_distinct_since(start_offset: int) -> Column:
        window = Window.orderBy(unix_date("usage_day")).rangeBetween(start_offset, 0)
        return theta_sketch_estimate(
            theta_union_agg("sketch", sketch_bits).over(window)
        )

    return daily_sketches.select(
        "usage_day",
        estimate_distinct_since(0).alias("day_resources"),
        estimate_distinct_since(1 - trailing_days).alias("trailing_resources"),
        estimate_distinct_since(Window.unboundedPreceding).alias("all_resources"),
    )
