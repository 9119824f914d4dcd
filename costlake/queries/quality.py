"""Data quality checks for completeness and consistency."""

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import quality, usage
from costlake.operators.bronze import compute_partition_stats
from costlake.operators.snapshots import find_quality_issues
from costlake.plans.lake import Lake
from costlake.plans.layers import quarantine
from costlake.queries.workspace import read_billed, read_snapshots
from costlake.sources.folders import materialize
from costlake.sources.inputs import read_bronze, read_input


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues per bronze row and quarantine rows that cannot be assigned to a time series."""
    issues_df = materialize(find_quality_issues(read_bronze(spark, data_dir)))
    quarantine(Lake.scratch(spark), issues_df)
    return issues_df


def partition_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, usage timestamp range and late-arriving row count of each bronze partition."""
    return compute_partition_stats(read_bronze(spark, data_dir))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by different resources, which cause their landing files to overwrite each other."""
    return quality.find_name_collisions(read_snapshots(spark, data_dir))


def conflicting_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources reported with more than one cost for the same minute."""
    return quality.find_conflicting_snapshots(read_snapshots(spark, data_dir))


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of live resources returned by each five-minute poll to detect outages."""
    return quality.compute_poll_completeness(read_snapshots(spark, data_dir))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the metered cost missed because polls run every five minutes with only a two-minute lookback."""
    return usage.compute_lookback_coverage(read_input(spark, data_dir, "usage_charges"))


def closing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost missing from each day's last poll, which explains why totals by date and by resource differ."""
    return quality.compute_closing_gap(read_snapshots(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each resource's last polled cost of the day against the billing files."""
    return quality.reconcile_with_billing(
        read_snapshots(spark, data_dir), read_billed(spark, data_dir)
    )
