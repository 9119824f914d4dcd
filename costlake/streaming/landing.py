"""Ingest cost topic messages into the landing zone as JSON."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, substring, translate, when

from costlake.functions.paths import landing_object_name
from costlake.functions.records import WIRE_NAMES
from costlake.functions.times import parse_compact_day
from costlake.model import RECORD_COLUMNS
from costlake.operators.messages import decode_records, landing_reject_reason
from costlake.operators.relational import get_max_row_per_key
from costlake.session import run_concurrently
from costlake.sources.folders import read_text, write_text
from costlake.sources.tables import BatchLog, UpsertTable
from costlake.sources.text_files import list_files
from costlake.streaming.job import TableJob

# Deduplication keys for landed records. With OBJECT_NAME_KEY, resources that share a name overwrite each other.
OBJECT_NAME_KEY = ("object_name",)
RESOURCE_MINUTE_KEY = ("ResourceId", "UsageDate")

_WIRE_SCHEMA = "PreTaxCost double, UsageDate string, ResourceGroup string, ResourceId string, Currency string"


class LandingJob(TableJob):
    """Keeps the latest record per ``key``, ordering messages by the ``position`` columns.

    The streaming job only appends each batch to ``arrivals`` as JSON Lines, so its cost does not grow with history;
    last-write-wins deduplication happens on read. The loader compacts the arrivals into ``settled``, partitioned by
    hour. Each table has a single writer, so landing and loading can be scheduled independently and run concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = OBJECT_NAME_KEY,
        position: Sequence[str] = ("msg_offset",),
    ):
        super().__init__(spark, location)
        self.key = key
        self.position = position
        position_schema = ", ".join(f"{name} bigint" for name in position)
        schema = f"object_name string, {position_schema}, {_WIRE_SCHEMA}"
        self.arrivals = BatchLog(
            spark, f"{location}/arrivals", schema, file_format="json"
        )
        self.set_aside = BatchLog(
            spark,
            f"{location}/rejects",
            f"{position_schema}, payload string, flaw string",
        )
        compacted_schema = f"{schema}, settled_with bigint, usage_hour string"
        self.settled = UpsertTable(
            spark,
            f"{location}/records",
            compacted_schema,
            "usage_hour",
            file_format="json",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded_df = decode_records(stream).withColumn("flaw", landing_reject_reason())
        return decoded_df.select(
            *self.position,
            *RECORD_COLUMNS,
            landing_object_name(col("resource_id"), col("usage_date")).alias(
                "object_name"
            ),
            "flaw",
            when(col("flaw").isNotNull(), col("payload")).alias("payload"),
        )

    def merge(self, batch_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self.arrivals.append(
                batch_df.filter("flaw IS NULL").withColumnsRenamed(WIRE_NAMES)
            ),
            lambda: self.set_aside.append(batch_df.filter("flaw IS NOT NULL")),
        )

    def result(self) -> DataFrame:
        pending_df = self.arrivals.read_batches(
            self.arrivals.batches(after=self._settled_batch())
        )
        return self._as_records(
            self._last_writes(
                pending_df.unionByName(self.settled.read().select(*pending_df.columns))
            )
        )

    def rejects(self) -> DataFrame:
        """Return the rejected messages, deduplicated."""
        return self.set_aside.read().distinct()

    def settle(self) -> None:
        """Compact new arrival batches into the affected hourly partitions. Their files are not read again."""
        if batch_ids := self.arrivals.batches(after=self._settled_batch()):
            metadata_columns = {
                "settled_with": lit(batch_ids[-1]),
                "usage_hour": _hour_from_object_name(),
            }
            arrivals_df = self.arrivals.read_batches(batch_ids).withColumns(
                metadata_columns
            )
            self.settled.upsert(
                arrivals_df, self._last_writes, {"batch": batch_ids[-1]}
            )

    def hand_over(self, load_fn: Callable[[DataFrame], None]) -> bool:
        """Call ``load_fn`` with any records landed since its last success. Return False if none has ever landed."""
        self.settle()
        last_loaded = self._progress("_HANDED_OVER", "0 0")
        current = (self._settled_batch(), self.settled.version())
        if hours := self.settled.periods(written_after=last_loaded[1]):
            load_fn(
                self._as_records(
                    self.settled.read_periods(hours).filter(
                        col("settled_with") > last_loaded[0]
                    )
                )
            )
            write_text(
                self.spark, f"{self.location}/_HANDED_OVER", "{} {}".format(*current)
            )
        return bool(self.settled.periods())

    def retire_loaded(self, cleanup_fn: Callable[[DataFrame], None]) -> None:
        """Call ``cleanup_fn`` with a listing of the arrival files loaded since the last successful cleanup."""
        (last_cleaned,), (last_loaded, _) = self._progress(
            "_RETIRED", "0"
        ), self._progress("_HANDED_OVER", "0 0")
        if batch_ids := [
            batch_id
            for batch_id in self.arrivals.batches(after=last_cleaned)
            if batch_id <= last_loaded
        ]:
            cleanup_fn(
                list_files(
                    self.spark, list(map(self.arrivals.versions.folder, batch_ids))
                )
            )
            write_text(self.spark, f"{self.location}/_RETIRED", str(last_loaded))

    def superseded(self) -> list[str]:
        last_compacted = self._settled_batch()
        compacted_ids = [
            batch_id
            for batch_id in self.arrivals.batches()
            if batch_id <= last_compacted
        ]
        # Retain the latest compacted batch so that its ID is not reused.
        return [
            *super().superseded(),
            *map(self.arrivals.versions.folder, compacted_ids[:-1]),
        ]

    def _settled_batch(self) -> int:
        return self.settled.note().get("batch", 0)

    def _progress(self, marker_name: str, default: str) -> list[int]:
        return list(
            map(
                int,
                (
                    read_text(self.spark, f"{self.location}/{marker_name}") or default
                ).split(),
            )
        )

    def _last_writes(self, df: DataFrame) -> DataFrame:
        return get_max_row_per_key(df, self.key, self.position)

    def _as_records(self, landed_df: DataFrame) -> DataFrame:
        columns = [col(wire_name).alias(name) for name, wire_name in WIRE_NAMES.items()]
        return landed_df.select("object_name", *self.position, *columns)


def _hour_from_object_name() -> Column:
    """Extract the hour partition from the object name's suffix, so all versions of an object share a partition.

    A malformed time falls back to its day, so only names without a valid date accumulate in the ``undated`` partition.
    """
    hour = regexp_extract("object_name", r"(\d{4}_\d\d_\d\d_[012]\d)_\d\d\.json\z", 1)
    day = regexp_extract(
        "object_name", r"_(\d{4}_?\d\d_?\d\d)(?:\D.{0,16})?\.json\z", 1
    )
    partition = when(hour != "", hour).otherwise(translate(day, "_", ""))
    is_valid_date = parse_compact_day(
        substring(translate(partition, "_", ""), 1, 8)
    ).isNotNull()
    return when(is_valid_date, partition).otherwise("undated")
