"""Analytical queries over the polled snapshots."""

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import closes, intraday, lifecycle
from costlake.operators.silver import silver
from costlake.operators.snapshots import deduplicate_snapshots
from costlake.queries.workspace import read_closes, read_snapshots
from costlake.sources.folders import materialize
from costlake.sources.inputs import read_bronze, read_stored_dimension


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last snapshot per resource and day, which holds that day's total cost."""
    return closes.daily_close(deduplicate_snapshots(read_bronze(spark, data_dir)))


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, time span, longest gap and active status of each resource's time series."""
    return lifecycle.compute_series_stats(read_bronze(spark, data_dir))


def vanished_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last observation of each resource missing from the latest poll."""
    return lifecycle.vanished_resources(read_bronze(spark, data_dir))


def idle_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active resources that have incurred no cost for a day and are candidates for removal."""
    return lifecycle.find_idle_resources(read_bronze(spark, data_dir))


def rising_cost_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active resources with rising cost, including their forecast and share of subscription cost."""
    return lifecycle.build_rising_cost_watchlist(silver(read_bronze(spark, data_dir)))


def hourly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hourly spend per resource group from the running totals."""
    return intraday.compute_hourly_spend(read_snapshots(spark, data_dir))


def cost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday decreases in running totals, such as credits and corrections."""
    return intraday.find_cost_corrections(read_snapshots(spark, data_dir))


def top_resources_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five resources by cost for each resource group and day."""
    return closes.get_top_resources_per_group(materialize(read_closes(spark, data_dir)))


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost by subscription, resource group and provider, with separate subtotals for each currency."""
    return closes.rollup(read_closes(spark, data_dir))


def stale_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost against a stale dimension, keeping unmatched rows from both sides of the join."""
    return closes.aggregate_cost_by_dimension(
        read_closes(spark, data_dir), read_stored_dimension(spark, data_dir)
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of daily resource cost per provider and currency."""
    return closes.compute_cost_quantiles(read_closes(spark, data_dir))
