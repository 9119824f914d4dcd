"""Sessionization of resource activity on the cost topic."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    flatten,
    size,
)

from costlake.functions.times import minutes_between, second_of_day
from costlake.operators.messages import get_valid_snapshots
from costlake.operators.relational import high_water_mark
from costlake.sources.tables import UpsertTable
from costlake.streaming.job import TableJob


class ActivitySessions(TableJob):
    """Maintains sessions per resource path: sequences of polls at most ``gap_minutes`` apart.

    Sessions are split at midnight, stored with their distinct poll times, and merged on read. This way an arbitrarily
    late message can still merge two sessions, a redelivery counts once, and no row spans more than a day.
    """

    def __init__(self, spark: SparkSession, location: str, gap_minutes: int = 60):
        super().__init__(spark, location)
        self.gap_minutes = gap_minutes
        schema = "resource_path string, first_ts timestamp, last_ts timestamp, seen array<int>, usage_day date"
        self.sessions = UpsertTable(spark, f"{location}/sessions", schema, "usage_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_valid_snapshots(stream).select(
            "resource_path", "usage_ts", "usage_day"
        )

    def merge(self, batch_df: DataFrame) -> None:
        ts = col("usage_ts")
        polls_df = batch_df.distinct().withColumns(
            {"first_ts": ts, "last_ts": ts, "seen": array(second_of_day(ts))}
        )
        poll_times = array_distinct(flatten(collect_list("seen"))).alias("seen")
        self.sessions.upsert(
            polls_df,
            lambda df: self._linked(df, "resource_path", "usage_day").agg(
                *_session_bounds(), poll_times
            ),
        )

    def result(self) -> DataFrame:
        intervals_df = (
            self.sessions.read().withColumn("polls", size("seen")).drop("seen")
        )
        sessions_df = self._linked(intervals_df, "resource_path").agg(
            *_session_bounds(), F.sum("polls").alias("polls")
        )
        idle_minutes = minutes_between(
            "last_ts", high_water_mark(intervals_df, "last_ts")
        )
        return sessions_df.drop("_session").withColumn(
            "is_open", idle_minutes <= self.gap_minutes
        )

    def _linked(self, intervals_df: DataFrame, *keys: str) -> GroupedData:
        """Group each key's intervals into sessions where they overlap or are at most ``gap_minutes`` apart."""
        window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
        max_prior_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = intervals_df.withColumn(
            "_starts", minutes_between(max_prior_end, "first_ts") > self.gap_minutes
        )
        return flagged_df.withColumn(
            "_session", count_if("_starts").over(window)
        ).groupBy(*keys, "_session")


def _session_bounds() -> tuple[Column, Column]:
    return F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
