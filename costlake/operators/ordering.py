"""Distributed row numbers, running sums and lags for groups too large to sort in a single task.

A window function processes each group in one task. These operators instead range-partition the rows evenly,
across and within groups. Each range is processed independently, then adjusted using a summary of the preceding
ranges. Only the first group in a range can continue from an earlier range, so there is at most one summary per
partition, and the summaries are broadcast. ``order`` must be unique within each ``within`` group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from costlake.operators.relational import get_max_row_per_key, null_safe_join
from costlake.sources.folders import materialize


def with_running_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add the running sums of ``amounts``, which must not be null."""
    partitioned = _partition_by_range(rows.withColumns(amounts), order, within)
    range_keys = [*within, "_range"]
    offset_names = {name: f"_before_{name}" for name in amounts}

    offset_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *range_keys,
            *(
                F.sum(name).over(offset_window).alias(offset)
                for name, offset in offset_names.items()
            ),
        )
        .dropna(subset=list(offset_names.values()))
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(name).over(running_window) + zeroifnull(offset)
        for name, offset in offset_names.items()
    }
    return (
        _join_range_summaries(partitioned, offsets, range_keys)
        .withColumns(running_sums)
        .drop("_range", *offset_names.values())
    )


def with_row_number(
    rows: DataFrame,
    output_column: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at 1."""
    return with_running_sums(rows, order, within, **{output_column: lit(1)})


def with_previous(
    rows: DataFrame, column: str, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add the previous row's value of ``column`` as ``previous_<column>``, using ascending sort order."""
    partitioned = _partition_by_range(rows, order, within)
    range_keys = [*within, "_range"]

    previous_range_value = (
        lag(column)
        .over(Window.partitionBy(*within).orderBy("_range"))
        .alias("_carried")
    )
    last_rows = get_max_row_per_key(
        partitioned.select(*dict.fromkeys([*range_keys, *order, column])),
        range_keys,
        order,
    )
    boundary_values = last_rows.select(*range_keys, previous_range_value).dropna(
        subset="_carried"
    )

    range_window = Window.partitionBy(*range_keys).orderBy(*order)
    previous = when(row_number().over(range_window) == 1, col("_carried")).otherwise(
        lag(column).over(range_window)
    )
    joined = _join_range_summaries(partitioned, boundary_values, range_keys)
    return joined.withColumn(f"previous_{column}", previous).drop("_range", "_carried")


def _partition_by_range(
    rows: DataFrame, order: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    """Range-partition and materialize the rows, since they are read twice and bounds vary between evaluations."""
    return materialize(
        rows.repartitionByRange(*within, *order).withColumn(
            "_range", spark_partition_id()
        )
    )


def _join_range_summaries(
    partitioned: DataFrame, summaries: DataFrame, range_keys: Sequence[str]
) -> DataFrame:
    num_ranges = len(partitioned.inputFiles())
    if num_ranges <= 1:
        # A single range has no preceding ranges, so skip computing the summaries.
        return null_safe_join(partitioned, summaries.limit(0), range_keys, "left")
    # Force one task per range; otherwise Spark would coalesce ranges whose rows compress well.
    return null_safe_join(
        partitioned.repartitionById(num_ranges, "_range"),
        broadcast(summaries),
        range_keys,
        "left",
    )
