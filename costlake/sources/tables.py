"""File-based tables. Each supports a single writer at a time, and a table that was never written reads as empty.

Replaced files are retained for active readers. Those written by the current run are deleted on its next write.
Those from earlier runs are only listed by ``superseded``, leaving cleanup to storage lifecycle tools.

Externally written files at a table's location are read as its content until the first write migrates them.
"""

import re
import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import StringType, StructType

from costlake.operators.relational import conform, get_new_rows, build_pruning_filter
from costlake.sources.folders import (
    HIGH_COMPRESSION_CODEC,
    VersionedFolder,
    folder_value,
    glob,
    make_folder,
    parent,
)
from costlake.sources.plain_folders import read_plain_folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_FILES_PER_PARTITION = 32
_MAX_FILES_PER_TASK = 32
# Spark includes the same random ID in the name of every file produced by a single write.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{18})")


class PartitionWrite(NamedTuple):
    """The files added to one partition by a single write."""

    partition: str
    files: list[str]


@dataclass(frozen=True)
class FileTable(ABC):
    """Base class that defines a table's storage layout.

    ``newest_first`` is the column by which each file is sorted in descending order. ``other_names`` maps columns to
    the aliases they may have in externally written files.
    """

    spark: SparkSession
    location: str
    schema: str
    partition_by: str | None = None
    newest_first: str | None = None
    file_format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    other_names: Mapping[str, str] = field(default_factory=dict)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def superseded(self) -> list[str]:
        """List the folders that ``read`` no longer uses."""

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return VersionedFolder.number(self.versions.current())

    def note(self) -> dict:
        """Return the writer-supplied metadata of the latest version, which is committed atomically with the data."""
        return self.versions.contents().get("note", {})

    @cached_property
    def versions(self) -> VersionedFolder:
        """The version folders that contain the table's files."""
        return VersionedFolder(self.spark, self.location)

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _subfolders(self) -> dict[str, Column]:
        """Return the boolean expressions that define subpartitions, keyed by column name."""
        return {}

    def _file_order(self) -> list[Column]:
        """Return the sort order of the rows within each file."""
        return [desc(self.newest_first)] if self.newest_first else []

    def _scan(self, *folders: str) -> DataFrame:
        schema = "".join(
            [self.schema, *(f", {name} boolean" for name in self._subfolders())]
        )
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.read_options)
        )
        if not folders:
            return reader.load([]).limit(0)
        df = reader.option("basePath", self.location).load(list(folders))
        if (
            self.partition_by
            and self._struct[self.partition_by].dataType == StringType()
        ):
            # Spark writes empty-string partition values to the null partition.
            return df.fillna("", [self.partition_by])
        return df

    def _load(self, *folders: str) -> DataFrame:
        return conform(self._scan(*folders), self._struct)

    def _foreign_rows(self) -> DataFrame | None:
        layout = self._struct, self.file_format, self.partition_by, self.other_names
        return read_plain_folder(self.spark, self.location, *layout)

    def _unwritten(self) -> DataFrame:
        external_df = self._foreign_rows()
        return self._load() if external_df is None else external_df

    def _save(self, df: DataFrame, folder: str, span: int | None = None) -> None:
        subpartitions = self._subfolders()
        df = conform(df, self._struct).withColumns(subpartitions)
        partition_cols = (
            [self.partition_by, *subpartitions] if self.partition_by else []
        )
        spans_many_partitions = span is None or span > _MAX_FILES_PER_TASK
        if (
            partition_cols
            and spans_many_partitions
            and _get_shuffle_partitions(self.spark) > _MAX_FILES_PER_PARTITION
        ):
            # Rebalance to avoid one small file per task in every partition. Large partitions are still split.
            df = df.hint("rebalance", *partition_cols)
        if sort_order := self._file_order():
            df = df.sortWithinPartitions(*partition_cols, *sort_order)
        codec_options = (
            {"compression": HIGH_COMPRESSION_CODEC}
            if self.file_format == "parquet"
            else {}
        )
        writer = (
            df.write.format(self.file_format)
            .options(**{**codec_options, **self.write_options})
            .partitionBy(*partition_cols)
        )
        # Use a unique staging folder, so that this write never commits files left behind by a killed one.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
        )
        writer.mode("append").save(folder)


class ReplaceableTable(FileTable):
    """A table that supports a full overwrite."""

    @abstractmethod
    def replace(self, df: DataFrame, note: dict | None = None) -> None:
        """Atomically overwrite the table, keeping the previous ``note`` by default. ``df`` may read from the table."""

    def take_over(self) -> None:
        """Migrate any externally written data into the first version if the table has no versions yet."""
        if not self.version() and (external_df := self._foreign_rows()) is not None:
            self.replace(external_df)


class Table(ReplaceableTable):
    """A table that supports appends and full overwrites. Its latest version contains all of its data."""

    def read(self) -> DataFrame:
        current = self.versions.current()
        return self._load(current) if current else self._unwritten()

    def read_newest(self) -> DataFrame:
        """Read the partition with the highest value, determined from folder names without opening any files."""
        return self.read_partitions(sorted(self._partitions())[-1:])

    def read_partitions(self, values: Collection[str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._load(
            *(folder for value, folder in self._partitions().items() if value in values)
        )

    def partition_count(self) -> int:
        """Count the table's partitions using folder names only."""
        return len(self._partitions())

    def loads(self) -> dict[str, PartitionWrite]:
        """Group the table's files by partition and write ID, under keys that are stable until it is overwritten.

        A job that tracks these keys can identify exactly which rows are new from a file listing alone.
        """
        self.take_over()
        writes: dict[str, PartitionWrite] = {}
        for file in map(unquote, self.read().inputFiles()):
            partition = _partition_value(
                re.findall(f"/({self.partition_by}=[^/]*)", file)[-1]
            )
            file_name = file.rpartition("/")[2]
            write_id = (
                match[1] if (match := _WRITE_ID_PATTERN.match(file_name)) else file_name
            )
            writes.setdefault(
                f"{partition}/{write_id}", PartitionWrite(partition, [])
            ).files.append(file)
        return writes

    def read_loads(self, writes: Iterable[PartitionWrite]) -> DataFrame:
        """Read the files of the given partition writes, as returned by ``loads``."""
        return self._load(*(file for write in writes for file in write.files))

    def folder(self) -> str:
        """Return the current version folder, creating an empty table if none exists."""
        self.take_over()
        if current := self.versions.current():
            return current
        with self.versions.writing({"note": {}}) as folder:
            make_folder(self.spark, folder)
        return folder

    def replace(
        self, df: DataFrame, note: dict | None = None, span: int | None = None
    ) -> None:
        """Overwrite the table. ``span`` estimates how many partitions ``df`` covers; a low value skips the shuffle."""
        self.versions.reclaim()
        with self.versions.writing(
            {"note": self.note() if note is None else note}
        ) as folder:
            self._save(df, folder, span)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self._save(df, self.folder())

    def append_unseen(
        self, df: DataFrame, key_cols: Sequence[str], narrow_by: Sequence[str] = ()
    ) -> None:
        """Idempotently append one row for each ``key_cols`` value that is not already in the table.

        ``narrow_by`` lists low-cardinality columns determined by the key, such as a day or a minute. The scan of
        stored rows is pruned to those with matching values.
        """
        stored_df = self.read()
        if narrow_by and self.versions.current():
            stored_df = stored_df.filter(build_pruning_filter(df, narrow_by))
        self.append(get_new_rows(conform(df, self._struct), stored_df, key_cols))

    def superseded(self) -> list[str]:
        return self.versions.superseded()

    def _partitions(self) -> dict[str, str]:
        self.take_over()
        current = self.versions.current()
        folders = (
            glob(self.spark, f"{current}/{self.partition_by}=*") if current else []
        )
        return {_partition_value(folder): folder for folder in folders}


class UpsertTable(ReplaceableTable):
    """A table partitioned by calendar period, where an update rewrites only the affected partitions.

    Each version contains only the rewritten partitions, and its commit marker maps every period to the version that
    stores it. Reads and writes therefore do not slow down as versions accumulate.
    """

    def read(self) -> DataFrame:
        return (
            self._load(*self._partitions().values())
            if self.version()
            else self._unwritten()
        )

    def read_newest(self) -> DataFrame:
        """Read the partition for the latest period."""
        self.take_over()
        periods = sorted(
            self._partitions(), key=lambda period: period.replace(_NULL_PARTITION, "")
        )
        return self.read_periods(periods[-1:])

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read the partitions for the given periods."""
        return self._load(
            *(
                folder
                for period, folder in self._partitions().items()
                if period in periods
            )
        )

    def periods(self, written_after: int = 0) -> set[str]:
        """Return the table's periods, optionally only those written after the given version."""
        folders = self._partitions()
        return {
            period
            for period, folder in folders.items()
            if VersionedFolder.number(parent(folder)) > written_after
        }

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the distinct periods in ``df``. Collects one value per calendar period to the driver."""
        period_col = coalesce(
            col(self.partition_by).cast("string"), lit(_NULL_PARTITION)
        )
        return {period for (period,) in df.select(period_col).distinct().collect()}

    def replace(
        self, df: DataFrame, note: dict | None = None, span: int | None = None
    ) -> None:
        self.rewrite(self.periods(), df, note, span)

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        note: dict | None = None,
    ) -> DataFrame:
        """Atomically upsert ``updates_df`` and return the new contents of the affected partitions.

        ``merge_fn`` receives the union of the updates and the stored rows of those partitions, and returns the
        rows to keep. ``updates_df`` is evaluated twice.
        """
        updates_df = conform(updates_df, self._struct)
        affected_periods = self._touched(updates_df)
        return self.rewrite(
            affected_periods,
            merge_fn(self.read_periods(affected_periods).unionByName(updates_df)),
            note,
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``."""
        self.rewrite(self._touched(df), df)

    def rewrite(
        self,
        periods: Iterable[str],
        df: DataFrame,
        note: dict | None = None,
        span: int | None = None,
    ) -> DataFrame:
        """Atomically drop ``periods`` and overwrite the partitions present in ``df``. Return the rows as stored.

        ``span`` estimates how many periods ``df`` covers; a low value skips the shuffle.
        """
        folders = self._partitions()
        self.versions.reclaim(in_use=folders.values())
        period_versions = {
            period: VersionedFolder.number(parent(folders[period]))
            for period in folders.keys() - set(periods)
        }
        with self.versions.writing(
            {"note": self.note() if note is None else note, "places": period_versions}
        ) as folder:
            self._save(df, folder, span)
            written_folders = glob(self.spark, f"{folder}/{self.partition_by}=*")
            period_versions.update(
                dict.fromkeys(
                    map(folder_value, written_folders), VersionedFolder.number(folder)
                )
            )
        return self._load(*written_folders)

    def superseded(self) -> list[str]:
        return self.versions.superseded(in_use=self._partitions().values())

    def _partitions(self) -> dict[str, str]:
        """Map each period to its current partition folder."""
        period_versions = self.versions.contents().get("places")
        if period_versions is None:
            # Legacy markers have no "places" mapping, so use the latest version that contains each period.
            versions = self.versions.complete()
            return {
                folder_value(path): path
                for version in versions
                for path in glob(self.spark, f"{version}/{self.partition_by}=*")
            }
        return {
            period: f"{self.versions.folder(number)}/{self.partition_by}={period}"
            for period, number in period_versions.items()
        }

    def _touched(self, df: DataFrame) -> set[str]:
        self.take_over()
        return self.periods_of(df) if self.version() else set()


class BatchLog(FileTable):
    """An append-only table in which each batch is committed atomically as its own version."""

    def read(self) -> DataFrame:
        return self.read_batches(self.batches())

    def read_batches(self, batch_numbers: Iterable[int]) -> DataFrame:
        """Read the given batches."""
        return self._load(*map(self.versions.folder, batch_numbers))

    def batches(self, after: int = 0) -> list[int]:
        """List the committed batch numbers greater than ``after``, without checking earlier batches."""
        return [
            number
            for number in range(after + 1, self.version() + 1)
            if self.versions.is_complete(number)
        ]

    def append(self, df: DataFrame) -> int:
        """Append a batch and return its number."""
        with self.versions.writing() as folder:
            self._save(df, folder)
        return VersionedFolder.number(folder)

    def superseded(self) -> list[str]:
        current = self.versions.current() or ""
        committed = set(self.versions.complete())
        return [
            folder
            for folder in self.versions.started()
            if folder < current and folder not in committed
        ]


def list_superseded_folders(owner: object) -> list[str]:
    """List the superseded folders of all tables that are attributes of ``owner``."""
    tables = (value for value in vars(owner).values() if isinstance(value, FileTable))
    return [folder for table in tables for folder in table.superseded()]


def _partition_value(folder: str) -> str:
    return folder_value(folder).replace(_NULL_PARTITION, "")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
