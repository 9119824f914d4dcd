"""Generic relational helpers. All of them treat null as a regular key value."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, lit, struct, unix_micros
from pyspark.sql.types import StructType

from costlake.functions.times import EPOCH

MAX_IN_LIST_VALUES = 10_000


def conform(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select exactly the columns of ``schema``, in schema order, and cast them to its types."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    casts = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return rows.selectExpr(*casts)


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it. Generator output is
    never inlined, so the expression is wrapped in a generator.
    """
    return rows.withColumn(name, explode_outer(array(expr)))


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality. The output key columns come from ``left``."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def get_max_row_per_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the maximum row per key by ``order_columns``. The remaining columns break ties, and nulls sort lowest.

    Uses an aggregation instead of a window, so even a skewed group is reduced to one row per task before the
    shuffle. Any additional ``aggregates`` are computed per group in the same pass.
    """
    other_columns = [
        name for name in rows.columns if name not in (*key_columns, *order_columns)
    ]
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    max_rows = rows.groupBy(*key_columns).agg(
        F.max(struct(*order_columns, *other_columns)).alias("_best"), *extra_aggs
    )
    return max_rows.select(*key_columns, "_best.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def get_new_rows(
    rows: DataFrame, existing: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key that is in ``rows`` but not in ``existing``. Rows sharing a key must be exact duplicates.

    A single aggregation over the union replaces a distinct and an anti join, and collapses duplicates on
    either side before the shuffle.
    """
    combined = rows.withColumn("_stored", lit(False)).unionByName(
        existing.select(*key_columns, lit(True).alias("_stored")),
        allowMissingColumns=True,
    )
    non_key_aggs = [
        F.max(name).alias(name) for name in combined.columns if name not in key_columns
    ]
    return (
        combined.groupBy(*key_columns)
        .agg(*non_key_aggs)
        .filter(~col("_stored"))
        .select(*rows.columns)
    )


def build_pruning_filter(
    rows: DataFrame, columns: Sequence[str], most: int = MAX_IN_LIST_VALUES
) -> Column:
    """Build a predicate that keeps at least the rows of another table that match ``rows`` on ``columns``.

    Literal IN lists let scans prune partitions and row groups. List the coarsest column first: while there are more
    than ``most`` distinct combinations, the last column is dropped. With no columns left, the predicate is always true.
    """
    if not columns:
        return lit(True)
    string_columns = [col(name).cast("string") for name in columns]
    distinct_rows = rows.select(*string_columns).distinct().limit(most + 1).collect()
    if len(distinct_rows) > most:
        return build_pruning_filter(rows, columns[:-1], most)

    def null_safe_isin(column: Column, values: set[str | None]) -> Column:
        in_list = column.isin(sorted(values - {None}))
        return in_list | column.isNull() if None in values else in_list

    return reduce(
        and_,
        (
            null_safe_isin(column, {row[index] for row in distinct_rows})
            for index, column in enumerate(string_columns)
        ),
    )


def high_water_mark(rows: DataFrame, column: str) -> Column:
    """Return the maximum value of a column as a scalar subquery."""
    return rows.select(F.max(column)).scalar()


def get_max_timestamp(rows: DataFrame, column: str) -> datetime:
    """Return the maximum timestamp of a column in UTC, or the Unix epoch if there is none."""
    (micros,) = rows.select(unix_micros(F.max(column))).first()
    return EPOCH + timedelta(microseconds=micros or 0)


def filter_latest_partition(rows: DataFrame, column: str) -> DataFrame:
    """Filter to the latest partition. Its value is collected first so that every scan can use partition pruning."""
    (latest_partition,) = rows.select(F.max(column).cast("string")).first()
    return rows.filter(
        col(column) == lit(latest_partition).cast(rows.schema[column].dataType)
    )
