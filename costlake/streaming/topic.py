"""Streaming jobs that decode, deduplicate and monitor the cost topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_if, when, window
from pyspark.sql.streaming import DataStreamWriter

from costlake.functions.paths import extract_path_parts
from costlake.functions.times import seconds_between, utc_day
from costlake.model import POLL_SECONDS, RESOURCE_KEY_COLUMNS
from costlake.operators.messages import get_valid_snapshots, decode_snapshots
from costlake.operators.relational import conform, get_max_row_per_key, null_safe_join
from costlake.operators.snapshots import SNAPSHOT_IDENTITY
from costlake.sources.tables import Table, UpsertTable
from costlake.streaming.job import StreamJob, TableJob

_SNAPSHOT_SCHEMA = "resource_path string, resource_group string, currency string, cost double, usage_ts timestamp"


class MessageDecoder(StreamJob):
    """Appends every message exactly once: as a typed snapshot, or as a reject with its payload and reject reason."""

    SCHEMA = f"msg_offset bigint, arrived_at timestamp, {_SNAPSHOT_SCHEMA}, flaw string, payload string, accepted boolean"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_valid = col("flaw").isNull()
        validation_columns = {
            "accepted": is_valid,
            "payload": when(~is_valid, col("payload")),
        }
        decoded_df = conform(
            decode_snapshots(stream).withColumns(validation_columns), self.SCHEMA
        )
        return (
            decoded_df.writeStream.format("parquet")
            .partitionBy("accepted")
            .option("path", self._folder())
        )

    def result(self) -> DataFrame:
        return (
            self._messages()
            .filter("accepted")
            .select("msg_offset", "arrived_at", *SNAPSHOT_IDENTITY)
        )

    def rejects(self) -> DataFrame:
        """Return the rejected messages."""
        return (
            self._messages()
            .filter("NOT accepted")
            .select("msg_offset", "arrived_at", "payload", "flaw")
        )

    def _folder(self) -> str:
        return f"{self.location}/messages"

    def _messages(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self._folder())


class Deduplicator(TableJob):
    """Appends each snapshot exactly once, regardless of duplicate or late delivery.

    The output table is the deduplication state: a batch is compared only with stored snapshots for the same minutes.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = f"{_SNAPSHOT_SCHEMA}, usage_date string, usage_day date"
        self.snapshots = Table(spark, f"{location}/snapshots", schema, "usage_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return conform(get_valid_snapshots(stream), self.snapshots.schema)

    def merge(self, batch_df: DataFrame) -> None:
        self.snapshots.append_unseen(
            batch_df, batch_df.columns, narrow_by=["usage_day", "usage_date"]
        )

    def result(self) -> DataFrame:
        return self.snapshots.read().select(*SNAPSHOT_IDENTITY)


class TopicHealth(TableJob):
    """Tracks message counts, rejects and delays per five-minute arrival window. Spark keeps one state row for each."""

    def __init__(
        self, spark: SparkSession, location: str, late_after_seconds: int = POLL_SECONDS
    ):
        super().__init__(spark, location)
        self.late_after_seconds = late_after_seconds
        schema = (
            "period_start timestamp, messages bigint, rejected bigint, late_messages bigint, "
            "max_delay_seconds bigint, last_offset bigint, arrival_day date"
        )
        self.periods = UpsertTable(spark, f"{location}/periods", schema, "arrival_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = when(col("flaw").isNull(), seconds_between("usage_ts", "arrived_at"))
        return (
            decode_snapshots(stream)
            .groupBy(window("arrived_at", f"{POLL_SECONDS} seconds"))
            .agg(
                count("*").alias("messages"),
                count("flaw").alias("rejected"),
                count_if(delay > self.late_after_seconds).alias("late_messages"),
                F.max(delay).alias("max_delay_seconds"),
                F.max("msg_offset").alias("last_offset"),
            )
            .withColumns(
                {
                    "period_start": col("window.start"),
                    "arrival_day": utc_day("window.start"),
                }
            )
        )

    def merge(self, batch_df: DataFrame) -> None:
        self.periods.upsert(
            batch_df, lambda df: get_max_row_per_key(df, ["period_start"], ["messages"])
        )

    def result(self) -> DataFrame:
        return self.periods.read().drop("arrival_day")


class NewResourceDetector(TableJob):
    """Emits one row for each resource on the topic that is missing from the dimension ``known_resources_df``.

    This is sufficient when the topic is read in order. If an earlier message arrives after a resource is reported,
    it is recorded in a row flagged ``is_correction`` instead of reporting the resource as new again.
    """

    def __init__(
        self, spark: SparkSession, location: str, known_resources_df: DataFrame
    ):
        super().__init__(spark, location)
        self.known = known_resources_df.select(*RESOURCE_KEY_COLUMNS).distinct()
        schema = (
            "subscription_id string, resource_group string, resource_name string, first_offset bigint, "
            "usage_ts timestamp, cost double, is_correction boolean"
        )
        self.announcements = Table(spark, f"{location}/announcements", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        snapshots_df = get_valid_snapshots(stream).withColumns(
            extract_path_parts(col("resource_path"))
        )
        return snapshots_df.select(
            *RESOURCE_KEY_COLUMNS,
            col("msg_offset").alias("first_offset"),
            "usage_ts",
            "cost",
        )

    def merge(self, batch_df: DataFrame) -> None:
        reported_df = (
            self.announcements.read()
            .groupBy(*RESOURCE_KEY_COLUMNS)
            .agg(F.min("first_offset").alias("announced_at"))
        )
        unmatched_df = null_safe_join(
            _get_first_occurrences(batch_df),
            self.known,
            RESOURCE_KEY_COLUMNS,
            "left_anti",
        )
        reported_offset = col("announced_at")
        is_new_or_earlier = reported_offset.isNull() | (
            col("first_offset") < reported_offset
        )
        updates_df = null_safe_join(
            unmatched_df, reported_df, RESOURCE_KEY_COLUMNS, "left"
        ).filter(is_new_or_earlier)
        self.announcements.append(
            updates_df.withColumn("is_correction", reported_offset.isNotNull())
        )

    def result(self) -> DataFrame:
        return _get_first_occurrences(self.announcements.read().drop("is_correction"))


def _get_first_occurrences(df: DataFrame) -> DataFrame:
    inverted_offset_df = df.withColumn("_earliness", bitwise_not("first_offset"))
    return get_max_row_per_key(
        inverted_offset_df, RESOURCE_KEY_COLUMNS, ["_earliness"]
    ).drop("_earliness")
