"""Individual pipeline steps, exposed as queries for tracing the lineage of a reported value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from costlake.model import RECORD_COLUMNS, RESOURCE_KEY_COLUMNS
from costlake.operators import (
    landing,
    lifecycle,
    relational,
    reports,
    responses,
    snapshots,
    star,
    usage,
)
from costlake.operators.bronze import prefilter_by_usage_date, with_ingest_date
from costlake.operators.gold import compute_partition_forecasts, with_trend
from costlake.operators.messages import decode_records
from costlake.operators.silver import silver
from costlake.operators.skew import sort_globally
from costlake.queries.workspace import (
    build_star_lake,
    read_landing_listing,
    read_snapshots,
)
from costlake.sources.inputs import read_bronze, read_input, read_stored_dimension


def flatten_cost_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into records, preserving the date reported by the cost service."""
    flattened_df = responses.flatten(
        responses.classify_responses(read_input(spark, data_dir, "cost_responses"))
    )
    return decode_records(responses.encode(flattened_df)).select(
        "poll_id", "row_index", *RECORD_COLUMNS
    )


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metered charge that falls within a poll's lookback window, with the poll minute."""
    polled_charges_df = usage.assign_charges_to_polls(
        read_input(spark, data_dir, "usage_charges")
    )
    return polled_charges_df.select(
        "charge_id", "used_at", "poll_minute", "cost"
    ).distinct()


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing records that a refresh would load, each with its source file name."""
    lines_df = landing.file_lines(
        landing.loadable_files(read_input(spark, data_dir, "landing_files"))
    )
    return lines_df.filter("is_record").select("object_name", *RECORD_COLUMNS)


def merge_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the incremental load of the landing files and return the rows it would append to bronze."""
    _, listed_at = read_landing_listing(spark, data_dir)
    incoming_df = with_ingest_date(read_landing(spark, data_dir), listed_at.date())
    existing_df = prefilter_by_usage_date(incoming_df, read_bronze(spark, data_dir))
    return relational.get_new_rows(incoming_df, existing_df, RECORD_COLUMNS)


def latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows in the latest ingest date partition."""
    return relational.filter_latest_partition(read_bronze(spark, data_dir), "data_ref")


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the cost, usage timestamp and ingest date of each bronze row, setting invalid values to null."""
    return snapshots.normalize_types(read_bronze(spark, data_dir))


def parse_resource_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and parsed path components for each resource path and group in bronze."""
    return snapshots.count_rows_per_path(read_bronze(spark, data_dir))


def active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources present in the latest poll."""
    return lifecycle.get_active_resources(read_bronze(spark, data_dir))


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots from each resource's latest minute, including inactive resources."""
    return lifecycle.get_latest_snapshots(read_bronze(spark, data_dir))


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver time series with trend labels, sorted by usage timestamp descending."""
    return sort_globally(
        with_trend(silver(read_bronze(spark, data_dir))),
        desc("usage_ts"),
        *RESOURCE_KEY_COLUMNS,
        "cost"
    )


def daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one forecast per resource and ingest date, which gold repeats on every matching row."""
    return compute_partition_forecasts(silver(read_bronze(spark, data_dir)))


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver row per resource, which supplies the dimension attributes."""
    return star.current_state(with_trend(silver(read_bronze(spark, data_dir))))


def assign_resource_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key that an initial load assigns to each resource."""
    return star.assign_surrogate_keys(
        read_snapshots(spark, data_dir).select(*RESOURCE_KEY_COLUMNS).distinct()
    )


def lookup_resource_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each snapshot's surrogate key in the stored dimension, returning a null key if there is no match."""
    keys_df = star.get_min_key_per_resource(read_stored_dimension(spark, data_dir))
    keyed_df = star.with_resource_key(
        snapshots.deduplicate_snapshots(read_bronze(spark, data_dir)), keys_df
    )
    return keyed_df.select("resource_key", "cost", "usage_ts")


def fact_with_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join snapshots to the stored dimension, leaving attributes null for unmatched resources."""
    return star.with_attributes(
        lookup_resource_key(spark, data_dir), read_stored_dimension(spark, data_dir)
    )


def closing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows from each day's last poll, which are summed in the report by date."""
    return reports.run_report(
        reports.CLOSING_FACTS_SQL,
        facts=build_star_lake(spark, data_dir).star.read().facts,
    )


def latest_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows at each resource's latest timestamp, as shown in the resource report."""
    return reports.run_report(
        reports.LATEST_FACTS_SQL,
        facts=build_star_lake(spark, data_dir).star.read().facts,
    )
