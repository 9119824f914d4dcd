"""Streaming budget alerts computed from the cost topic."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from costlake.operators import budgets
from costlake.operators.billing import filter_billed_lines
from costlake.operators.messages import get_valid_snapshots
from costlake.operators.relational import conform, get_max_row_per_key
from costlake.sources.tables import UpsertTable
from costlake.streaming.job import TableJob

_READING_SCHEMA = (
    "resource_path string, currency string, usage_ts timestamp, msg_offset bigint, cost double, usage_day date, "
    "usage_hour string"
)
_ALERT_SCHEMA = (
    "subscription_id string, currency string, usage_day date, day_spend double, daily_limit double, "
    "alert_ts timestamp, alert_spend double"
)


class BudgetAlerts(TableJob):
    """Tracks each account's daily spend and the minute at which it exceeded a limit derived from ``exports``.

    Each micro-batch upserts readings into the affected hourly partitions and recomputes the alerts for those days.
    A late or corrected message can therefore change an alert's timestamp or retract the alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        exports: DataFrame,
        factor: float = budgets.LIMIT_FACTOR,
    ):
        super().__init__(spark, location)
        self.exports = exports
        self.factor = factor
        self.readings = UpsertTable(
            spark, f"{location}/readings", _READING_SCHEMA, "usage_hour"
        )
        self.alerts = UpsertTable(
            spark, f"{location}/alerts", _ALERT_SCHEMA, "usage_day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        snapshots_df = get_valid_snapshots(stream_df).filter(col("cost").isNotNull())
        return conform(
            snapshots_df.withColumn(
                "usage_hour", substring_index("usage_date", ":", 1)
            ),
            _READING_SCHEMA,
        )

    def merge(self, batch_df: DataFrame) -> None:
        key_cols = "resource_path", "currency", "usage_ts"
        self.readings.upsert(
            batch_df, lambda df: get_max_row_per_key(df, key_cols, ["msg_offset"])
        )
        affected_days = self.alerts.periods_of(batch_df)
        readings_df = self.readings.read_periods(
            {hour for hour in self.readings.periods() if hour[:10] in affected_days}
        )
        self.alerts.rewrite(
            affected_days,
            budgets.alerts(
                budgets.compute_running_spend(readings_df), self._limits(affected_days)
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _limits(self, days: set[str]) -> DataFrame:
        """Compute daily limits, filtering the exports to the baseline windows of ``days`` to prune the scan."""
        ordinals = {
            date.fromisoformat(day).toordinal()
            for day in days
            if not day.startswith("0000")
        }
        baseline_ordinals = {
            ordinal - lag
            for ordinal in ordinals
            for lag in range(1, budgets.BASELINE_DAYS + 1)
        }
        bill_dates = [
            int(f"{date.min + timedelta(ordinal - 1):%Y%m%d}")
            for ordinal in sorted(baseline_ordinals)
            if ordinal > 0
        ]
        return budgets.compute_daily_limits(
            filter_billed_lines(
                self.exports.filter(col("usage_date").isin(bill_dates))
            ),
            self.factor,
        )
