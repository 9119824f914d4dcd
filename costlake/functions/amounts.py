"""Helpers for parsing, summing and comparing monetary amounts."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from costlake.model import ACTIVE, FALLING, INACTIVE, RISING, STABLE

# Spark's cast alone would also accept Java numeric literals such as "1.5d" and "0x1p3".
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def finite_or_null(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return when(F.abs(amount) <= sys.float_info.max, amount)


def parse_amount(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid or not finite."""
    return finite_or_null(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def sum_sql(amount: str, over_clause: str = "") -> str:
    """Build SQL for a reproducible, unrounded sum of doubles, with an optional window ``over_clause``.

    The last digits of a floating-point sum depend on partitioning, which would reorder tied ranks between runs. To
    avoid this, each amount is split in two, using the same rule for all groups. The part that fits DECIMAL(29, 20) is
    summed exactly. The remainder, zero for typical amounts, is summed as a double to avoid truncation and overflow.
    """
    decimal_part = f"try_cast({amount} AS DECIMAL(29, 20))"
    remainder = f"{amount} - coalesce(CAST({decimal_part} AS DOUBLE), 0)"
    return f"(coalesce(CAST(sum({decimal_part}) {over_clause} AS DOUBLE), 0) + sum({remainder}) {over_clause})"


def total(column: str) -> Column:
    """Aggregate a column into a reproducible sum, ignoring nulls. Return null if there are no non-null values."""
    return expr(sum_sql(f"`{column}`"))


def sum_or_zero(column: str) -> Column:
    """Aggregate like ``total``, but return 0.0 if there are no non-null values."""
    return coalesce(total(column), lit(0.0))


def percent_change(cost: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, rounded to two decimals, or 0.0 if ``previous`` is null or zero."""
    return when(
        previous != 0, F.round(try_divide(cost - previous, previous) * 100, 2)
    ).otherwise(0.0)


def trend_label(
    change: Column, rising: str = RISING, falling: str = FALLING, stable: str = STABLE
) -> Column:
    """Label a change as rising, falling or stable. Null is treated as stable."""
    return when(change > 0, rising).when(change < 0, falling).otherwise(stable)


def status_label(
    is_active: Column, active: str = ACTIVE, inactive: str = INACTIVE
) -> Column:
    """Label a resource as active (still reported) or inactive."""
    return when(is_active, active).otherwise(inactive)
