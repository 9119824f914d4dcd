"""Queries that build silver, gold and the star schema, individually and end to end."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from costlake.functions.times import utc_day
from costlake.model import NAME_KEY_COLUMNS
from costlake.operators import snapshots
from costlake.operators.gold import with_trend
from costlake.operators.relational import filter_latest_partition, get_max_timestamp
from costlake.operators.reports import summarize_by
from costlake.operators.silver import silver
from costlake.plans import ingest, layers, maintenance, refresh, serving
from costlake.plans.lake import Lake
from costlake.queries.workspace import (
    build_bronze_lake,
    build_gold_lake,
    read_landing_listing,
    read_snapshots,
)
from costlake.sources.inputs import (
    INPUT_SCHEMAS,
    read_bronze,
    read_input,
    read_stored_dimension,
)
from costlake.sources.streams import file_stream


def typed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows without a valid timestamp or path and return the deduplicated, typed snapshots."""
    bronze_df = read_bronze(spark, data_dir)
    layers.quarantine(
        Lake.scratch(spark), snapshots.find_quality_issues(bronze_df, fatal_only=True)
    )
    return snapshots.deduplicate_snapshots(bronze_df)


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return silver from the full bronze history, with one time series per resource."""
    lake = Lake.scratch(spark)
    layers.rebuild_silver(lake, read_bronze(spark, data_dir))
    return lake.silver.read()


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return gold from the full silver history, with one forecast per resource and ingest date."""
    return build_gold_lake(spark, data_dir).gold.read()


def silver_newest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver for the latest ingest date only, with one time series per resource name."""
    lake = Lake.scratch(spark)
    layers.rebuild_silver(
        lake,
        filter_latest_partition(read_bronze(spark, data_dir), "data_ref"),
        NAME_KEY_COLUMNS,
    )
    return lake.silver.read()


def gold_newest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return gold for the latest ingest date only, with one forecast per resource name."""
    lake = Lake.scratch(spark)
    layers.rebuild_silver(
        lake,
        filter_latest_partition(read_bronze(spark, data_dir), "data_ref"),
        NAME_KEY_COLUMNS,
    )
    layers.rebuild_gold(lake, NAME_KEY_COLUMNS)
    return lake.gold.read()


def resource_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension table from gold, with a dense surrogate key and the latest attributes for each resource."""
    lake = build_gold_lake(spark, data_dir)
    serving.load_star(lake, lake.gold.read())
    return lake.catalog.read(serving.DIMENSION)


def cost_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from gold, with each snapshot and tombstone referencing its resource's surrogate key."""
    lake = build_gold_lake(spark, data_dir)
    serving.load_star(lake, lake.gold.read())
    return lake.catalog.read(serving.FACTS)


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current resources into the stored dimension, preserving its keys, and return each row's change type."""
    lake = Lake.scratch(spark)
    lake.star.update_dimension(read_stored_dimension(spark, data_dir))
    return serving.merge_dimension(
        lake, with_trend(silver(read_bronze(spark, data_dir)))
    )


def incremental_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily closes incrementally by ingest date, counting how often late-arriving data restated each."""
    lake = build_bronze_lake(spark, data_dir)
    maintenance.catch_up_closes(lake)
    return lake.closes.read()


def resource_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the intervals in which each resource was present with the same provider and currency."""
    lake = Lake.scratch(spark)
    maintenance.rebuild_history(lake, read_snapshots(spark, data_dir))
    return lake.history.read()


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly refresh end to end and return a per-resource summary from the serving tables."""
    lake = build_bronze_lake(spark, data_dir)
    refresh.hourly_refresh(lake, *read_landing_listing(spark, data_dir))
    return serving.get_resource_summary(lake)


def stable_key_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly refresh against the stored dimension, preserving existing surrogate keys."""
    lake = build_bronze_lake(spark, data_dir)
    lake.star.update_dimension(read_stored_dimension(spark, data_dir))
    refresh.hourly_refresh(
        lake,
        *read_landing_listing(spark, data_dir),
        refresh.RefreshOptions(stable_keys=True),
    )
    return serving.get_resource_summary(lake)


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver and gold from the landing files and return the deletes and inserts needed to sync a replica."""
    files_df, listed_at = read_landing_listing(spark, data_dir)
    lake = build_bronze_lake(spark, data_dir)
    layers.update_layers(lake)
    ingest.load_landed_files(lake, files_df, listed_at.date())
    layers.update_layers(lake, publish_changes=True)
    return layers.change_feed(lake).drop("from_version")


def land_then_refresh(
    spark: SparkSession, data_dir: str, landing_runs: int = 2
) -> DataFrame:
    """Simulate separately scheduled landing and refresh jobs and return a per-resource summary.

    The archived topic is replayed to the landing job over several runs, in schedule order. The refresh runs at the
    start and end of the topic's last day.
    """
    lake = build_bronze_lake(spark, data_dir)
    messages = read_input(spark, data_dir, "cost_messages")
    last_day = get_max_timestamp(messages, "arrived_at").date()
    is_before_last_day = utc_day("arrived_at") < lit(last_day)
    topic = f"{lake.root}/cost_messages"
    for run_date, is_due in [
        (last_day - timedelta(days=1), is_before_last_day),
        (last_day, ~is_before_last_day),
    ]:
        for run in range(landing_runs):
            messages.filter(
                is_due & (pmod("msg_offset", lit(landing_runs)) == run)
            ).write.parquet(topic, "append")
            refresh.land_messages(
                lake, file_stream(spark, topic, INPUT_SCHEMAS["cost_messages"])
            )
        refresh.refresh_landed(lake, run_date)
    return serving.get_resource_summary(lake)


def poll_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of polled responses through all layers and return the cost per resource group."""
    lake = Lake.scratch(spark)
    responses_df = read_input(spark, data_dir, "cost_responses")
    refresh.load_responses(
        lake, responses_df, get_max_timestamp(responses_df, "polled_at").date()
    )
    return summarize_by(serving.get_resource_summary(lake), "resource_group")
