"""Table definitions for a cost lake."""

import uuid

from pyspark.sql import SparkSession

from costlake.model import (
    BRONZE_SCHEMA,
    DIMENSION_SCHEMA,
    FILE_LISTING_SCHEMA,
    GOLD_SCHEMA,
)
from costlake.sources.catalog import Catalog
from costlake.sources.folders import VersionedFolder, create_scratch_folder
from costlake.sources.layers import bronze_table, gold_table, silver_table
from costlake.sources.star_store import StarStore
from costlake.sources.tables import (
    BatchLog,
    Table,
    UpsertTable,
    list_superseded_folders,
)
from costlake.sources.text_files import csv_table
from costlake.streaming.landing import RESOURCE_MINUTE_KEY, LandingJob

_RESOURCE_SCHEMA = "subscription_id string, resource_group string, resource_name string"

TOPIC_SCHEMA = "poll_id bigint, row_index int, poll_minute string, payload string"
POLL_SCHEMA = "msg_offset bigint, arrived_at timestamp, payload string, usage_day date"
SPAN_SCHEMA = f"{_RESOURCE_SCHEMA}, status string, first_ts timestamp, last_ts timestamp, partition_date date"
CHANGE_SCHEMA = f"change_type string, {GOLD_SCHEMA}, from_version bigint"
BAD_LINE_SCHEMA = "file_name string, line string"
QUARANTINE_SCHEMA = f"{BRONZE_SCHEMA}, finding string"
EXPORT_SCHEMA = (
    "export_id string, export_file string, usage_ts timestamp, cost double, resource_group string, "
    "resource_path string, currency string"
)
CLOSE_SCHEMA = (
    f"{_RESOURCE_SCHEMA}, usage_day date, close_ts timestamp, cost double, first_partition date, "
    "last_partition date, revisions bigint"
)
HISTORY_SCHEMA = (
    f"{_RESOURCE_SCHEMA}, period_number int, provider string, currency string, valid_from date, valid_to date, "
    "is_current boolean, total_cost double"
)
DETAIL_SCHEMA = f"{DIMENSION_SCHEMA}, cost double, pct_change double, forecast_cost double, usage_ts timestamp"


class Lake:
    """All tables under one root folder, and the catalog database that exposes them.

    Tables are created on first write. ``file_format`` applies to the bronze, silver and gold layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "costlake",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root = root.rstrip("/")

        self.topic = Table(spark, f"{root}/topic", TOPIC_SCHEMA)
        self.polls = Table(spark, f"{root}/polls", POLL_SCHEMA)
        self.response_landing = LandingJob(
            spark,
            f"{root}/response_landing",
            RESOURCE_MINUTE_KEY,
            position=("poll_id", "row_index"),
        )
        self.message_landing = LandingJob(
            spark, f"{root}/message_landing", RESOURCE_MINUTE_KEY
        )

        self.bronze = bronze_table(spark, f"{root}/bronze", file_format)
        self.archive = BatchLog(
            spark,
            f"{root}/bronze_archive",
            BRONZE_SCHEMA,
            "data_ref",
            file_format=file_format,
        )
        self.silver = silver_table(spark, f"{root}/silver", file_format)
        self.gold = gold_table(spark, f"{root}/gold", file_format)
        self.gold_spans = UpsertTable(
            spark, f"{root}/gold_spans", SPAN_SCHEMA, "partition_date"
        )
        self.gold_changes = UpsertTable(
            spark, f"{root}/gold_changes", CHANGE_SCHEMA, "from_version"
        )
        self.star = StarStore(spark, f"{root}/star")
        self.catalog = Catalog(spark, database, f"{root}/catalog")

        self.billing = Table(spark, f"{root}/billing", EXPORT_SCHEMA)
        self.closes = UpsertTable(
            spark, f"{root}/daily_close", CLOSE_SCHEMA, "usage_day"
        )
        self.history = Table(spark, f"{root}/resource_history", HISTORY_SCHEMA)
        self.detail_export = csv_table(spark, f"{root}/cost_detail", DETAIL_SCHEMA)
        self.next_day_models = VersionedFolder(spark, f"{root}/next_day_model")

        self.bad_lines = Table(spark, f"{root}/bad_lines", BAD_LINE_SCHEMA)
        self.quarantine = Table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
        self.retired_files = Table(spark, f"{root}/retired_files", FILE_LISTING_SCHEMA)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark), f"costlake_{uuid.uuid4().hex}")

    def superseded(self) -> list[str]:
        """List the folders that are no longer referenced by any table in this lake."""
        components = self.star, self.response_landing, self.message_landing
        return list_superseded_folders(self) + [
            folder for component in components for folder in component.superseded()
        ]
