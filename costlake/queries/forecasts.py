"""Forecasting and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from costlake.models import linear_forecast, next_day, profiles, robust_trend
from costlake.operators.snapshots import deduplicate_snapshots
from costlake.plans import training
from costlake.plans.lake import Lake
from costlake.queries.workspace import read_billed, read_snapshots
from costlake.sources.folders import materialize
from costlake.sources.inputs import read_bronze


def forecast_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each resource's running total ten minutes ahead and at midnight from a linear fit of its latest day."""
    return linear_forecast.forecast_latest_day(
        deduplicate_snapshots(read_bronze(spark, data_dir))
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast against a naive last-value baseline for each day."""
    return linear_forecast.backtest(read_snapshots(spark, data_dir))


def month_end_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each resource group's bill for the current month by extrapolating its trend."""
    return linear_forecast.project_month_end(read_billed(spark, data_dir))


def robust_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-resistant trend to the daily cost of each long-lived resource."""
    return robust_trend.fit_robust_trends(read_billed(spark, data_dir))


def next_day_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the next-day cost model, then score it on a holdout set of the last two weeks."""
    lake = Lake.scratch(spark)
    examples_df = materialize(next_day.build_examples(read_billed(spark, data_dir)))
    training.train_next_day_model(lake, examples_df.filter("NOT is_test"))
    return training.score_next_day(lake, examples_df.filter("is_test"))


def cost_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resources into four groups by spend profile to separate always-on, office-hours and batch workloads."""
    return profiles.cluster_profiles(
        profiles.spend_profiles(read_snapshots(spark, data_dir))
    )
