"""Shared query setup: input readers and scratch lake builders. The input tables are never modified."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from costlake.operators.billing import filter_billed_lines
from costlake.operators.closes import daily_close
from costlake.operators.relational import get_max_timestamp
from costlake.operators.snapshots import parse_snapshots
from costlake.plans import layers, serving
from costlake.plans.lake import Lake
from costlake.sources.inputs import read_bronze, read_input


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze snapshots without deduplicating, for queries that are unaffected by duplicates."""
    return parse_snapshots(read_bronze(spark, data_dir))


def read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily closes for each resource."""
    return daily_close(read_snapshots(spark, data_dir)).drop("snapshots")


def read_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing lines that have a valid date and a finite cost."""
    return filter_billed_lines(read_input(spark, data_dir, "daily_exports"))


def read_landing_listing(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, datetime]:
    """Return the landing files and their latest modification time, used as the current time for reproducibility."""
    files_df = read_input(spark, data_dir, "landing_files")
    return files_df, get_max_timestamp(files_df, "modified_at")


def build_bronze_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake with a working copy of bronze, for jobs that modify it."""
    lake = Lake.scratch(spark)
    lake.bronze.copy_from(read_bronze(spark, data_dir))
    return lake


def build_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake with silver and gold derived from the full bronze history."""
    lake = Lake.scratch(spark)
    layers.rebuild_silver(lake, read_bronze(spark, data_dir))
    layers.rebuild_gold(lake)
    return lake


def build_star_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake with published fact and dimension tables and their report views."""
    lake = Lake.scratch(spark)
    serving.load_star_from_bronze(lake, read_bronze(spark, data_dir))
    return lake
