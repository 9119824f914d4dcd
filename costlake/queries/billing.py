"""Analytical queries over the daily billing exports."""

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import billing
from costlake.queries.workspace import read_billed
from costlake.sources.inputs import read_input


def monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed cost per subscription and calendar month, with a month-over-month comparison."""
    return billing.monthly_cost(read_billed(spark, data_dir))


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all resources by billed cost, flagging the top ones that account for 80% of the total."""
    return billing.compute_cost_concentration(read_billed(spark, data_dir))


def cost_by_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down billed cost by resource lifetime: a day, a week, a month or longer."""
    return billing.cost_by_lifetime(read_billed(spark, data_dir))


def daily_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the day-over-day change in billed cost by new, removed and continuing resources."""
    return billing.daily_change(read_billed(spark, data_dir))


def rolling_group_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily cost series per resource group, with rolling seven-day and month-to-date totals."""
    return billing.rolling_group_cost(read_billed(spark, data_dir))


def cost_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a resource's billed cost exceeded twice its median over the preceding two weeks."""
    return billing.detect_spikes(read_billed(spark, data_dir))


def approx_resource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of billed resources: daily, trailing 30 days and cumulative."""
    return billing.estimate_resource_counts(
        read_input(spark, data_dir, "daily_exports")
    )
