"""Bronze, silver and gold tables, stored at any location in any of Spark's typed file formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, substring

from costlake.functions.records import WIRE_NAMES
from costlake.model import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from costlake.operators.bronze import has_valid_minute, prefilter_by_usage_date
from costlake.operators.relational import conform
from costlake.session import small_scans
from costlake.sources.tables import Table, UpsertTable

# Silver and gold column names used by existing cost lakes.
LEGACY_NAMES = {
    "subscription_id": "SubscriptionId",
    "resource_group": "ResourceGroup",
    "provider": "Provider",
    "resource_name": "ResourceName",
    "status": "StatusRecourse",
    "cost": "PreTaxCost",
    "pct_change": "Pct_Change",
    "currency": "Currency",
    "usage_ts": "UsageDate",
    "partition_date": "data_ref",
    "trend": "TendenciaCusto",
    "usage_epoch": "UsageDate_num",
    "forecast_cost": "PrevisaoProxima",
}


class BronzeTable(Table):
    """Raw history. Rows without a valid minute are partitioned separately to keep other files' time ranges narrow."""

    def read_near(self, records_df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows sharing a usage time with ``records_df``, skipping unrelated files."""
        self.take_over()
        current = self.versions.current()
        if not current:
            return self._load()
        stored_df = self._scan(current)
        return conform(
            prefilter_by_usage_date(records_df, stored_df, is_timed=stored_df["timed"]),
            self.schema,
        )

    def copy_from(self, history_df: DataFrame) -> None:
        """Overwrite the table with ``history_df``, avoiding a shuffle if it spans few ingestion dates."""
        num_partitions = history_df.select("data_ref").distinct().count()
        with small_scans(history_df.sparkSession):
            self.replace(history_df, span=num_partitions)

    def take_over(self) -> None:
        super().take_over()
        # Legacy versions without commit metadata are not partitioned by whether the minute is valid.
        if self.version() and not self.versions.contents():
            self.replace(self.read())

    def _subfolders(self) -> dict[str, Column]:
        return {"timed": has_valid_minute()}

    def _file_order(self) -> list[Column]:
        """Sort by day descending, then by resource, so that resource paths compress well in files and shuffles."""
        return [
            substring("usage_date", 1, 10).desc(),
            asc("resource_id"),
            *super()._file_order(),
        ]


def bronze_table(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> BronzeTable:
    """Return the bronze table: raw records partitioned by ingestion date."""
    return BronzeTable(
        spark,
        location,
        BRONZE_SCHEMA,
        "data_ref",
        "usage_date",
        file_format,
        other_names=WIRE_NAMES,
    )


def silver_table(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> UpsertTable:
    """Return the silver table: typed time series partitioned by ingestion date and sorted newest first."""
    layout = SILVER_SCHEMA, "partition_date", "usage_ts", file_format
    return UpsertTable(spark, location, *layout, other_names=LEGACY_NAMES)


def gold_table(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> UpsertTable:
    """Return the gold table: time series with trends and forecasts, partitioned by ingestion date."""
    return UpsertTable(
        spark,
        location,
        GOLD_SCHEMA,
        "partition_date",
        None,
        file_format,
        other_names=LEGACY_NAMES,
    )


LAYERS = {"bronze": bronze_table, "silver": silver_table, "gold": gold_table}


def read_layer(
    spark: SparkSession, layer: str, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one of ``LAYERS`` without modifying it, whether it was written by this library or externally.

    Rows are not validated or deduplicated. A missing or empty folder yields an empty DataFrame, and data that cannot
    be read as the requested layer raises an error.
    """
    return LAYERS[layer](spark, location.rstrip("/"), file_format).read()
