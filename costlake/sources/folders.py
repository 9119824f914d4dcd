"""Utilities for any Hadoop-compatible file system: shared scratch space and versioned folders.

This is the only module that deletes data, and it only deletes folders that it created during the same run.
"""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import cached_property
from itertools import count
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# For tables with one row per snapshot, where long names repeat too far apart for the default codec to compress well.
HIGH_COMPRESSION_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def parent(location: str) -> str:
    """Return the parent folder of a location."""
    return location.rpartition("/")[0]


def folder_value(folder: str) -> str:
    """Extract the URL-decoded value from a Hive-style ``column=value`` folder name."""
    return unquote(folder.rpartition("=")[2])


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Return a folder's sorted entries, excluding hidden ones that Spark skips, or an empty list if it is missing."""
    file_system, path = _locate(spark, location)
    if not file_system.exists(path):
        return []
    entries = (status.getPath().toString() for status in file_system.listStatus(path))
    return sorted(
        entry
        for entry in entries
        if not entry.rpartition("/")[2].startswith(("_", "."))
    )


def contains_data(spark: SparkSession, location: str) -> bool:
    """Check whether a location is, or recursively contains, a non-empty, non-hidden file."""
    file_system, path = _locate(spark, location)
    status = file_system.getFileStatus(path)
    return (
        status.getLen() > 0
        if status.isFile()
        else any(
            contains_data(spark, child) for child in list_children(spark, location)
        )
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it is missing."""
    file_system, path = _locate(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, path = _locate(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _locate(spark, location)
    file_system.mkdirs(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in the shared folder, deleted when its ``scratch_scope`` or the application exits."""
    location = f"{get_shared_folder(spark)}/costlake-{uuid.uuid4().hex}"
    file_system, path = _locate(spark, location)
    file_system.mkdirs(path)
    if scope := _scope.get():
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or function on exit, so that they do not accumulate."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize a DataFrame in shared scratch space, so that it is computed once and survives executor loss."""
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(location, compression=codec)
    return spark.read.schema(rows.schema).parquet(location)


class VersionedFolder:
    """Numbered version folders under one location, each visible only once its commit marker exists.

    Writing a new version instead of overwriting in place lets a job read the table it is replacing, gives concurrent
    readers a consistent view, and makes partial writes harmless. A hint file points to the latest version, so the
    folders only need to be listed if a job failed mid-commit.
    """

    MARKER = "_COMPLETE"
    HINT = "_NEWEST"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._written: dict[str, set[str] | None] = {}

    @staticmethod
    def is_version(location: str) -> bool:
        """Check whether a location follows the version folder naming convention."""
        return location.rpartition("/")[2].startswith("version=")

    @staticmethod
    def number(folder: str | None) -> int:
        """Return the version number of a folder, or 0 if no folder is given."""
        return int(folder_value(folder)) if folder else 0

    def folder(self, number: int) -> str:
        """Return the folder path for a version number."""
        return f"{self._root}/version={number:09d}"

    def is_complete(self, number: int) -> bool:
        """Check whether a version was committed and still exists."""
        return exists(self.spark, f"{self.folder(number)}/{self.MARKER}")

    def started(self) -> list[str]:
        """List all version folders, including uncommitted ones, oldest first."""
        return glob(self.spark, f"{self.location}/version=*")

    def complete(self) -> list[str]:
        """List the committed version folders, oldest first."""
        markers = glob(self.spark, f"{self.location}/version=*/{self.MARKER}")
        return [parent(marker) for marker in markers]

    def current(self) -> str | None:
        """Return the latest committed version folder, if any."""
        try:
            hint = read_text(self.spark, f"{self._root}/{self.HINT}")
        except Py4JJavaError:
            # The hint file is being written concurrently.
            hint = ""
        if hint.isdigit() and self.is_complete(int(hint)):
            return self.folder(int(hint))
        return max(self.complete(), default=None)

    def contents(self, number: int | None = None) -> dict:
        """Return the commit metadata of a version (default: latest), or an empty dict if it does not exist."""
        folder = self.current() if number is None else self.folder(number)
        return json.loads(
            folder and read_text(self.spark, f"{folder}/{self.MARKER}") or "{}"
        )

    @contextmanager
    def writing(self, metadata: dict | None = None) -> Iterator[str]:
        """Yield the next version folder. On success, commit it with ``metadata`` as of the end of the block."""
        candidates = map(self.folder, count(self.number(self.current()) + 1))
        folder = next(folder for folder in candidates if not exists(self.spark, folder))
        yield folder
        marker = f"{folder}/{self.MARKER}"
        write_text(self.spark, f"{marker}.draft", json.dumps(metadata or {}))
        # Write the hint before committing, so that it never points to a version older than the latest.
        write_text(self.spark, f"{self._root}/{self.HINT}", str(self.number(folder)))
        file_system, draft_path = _locate(self.spark, f"{marker}.draft")
        if not file_system.rename(draft_path, _locate(self.spark, marker)[1]):
            raise OSError(f"{folder} could not be committed.")
        self._written[folder] = None

    def superseded(self, in_use: Iterable[str] = ()) -> list[str]:
        """List versions older than the current one. For those with subfolders ``in_use``, list only the unused ones."""
        in_use, current = set(in_use), self.current() or ""
        referenced_versions = {parent(folder) for folder in in_use}
        older_versions = [folder for folder in self.started() if folder < current]
        subfolders = (
            child
            for folder in older_versions
            if folder in referenced_versions
            for child in list_children(self.spark, folder)
        )
        return [
            folder for folder in older_versions if folder not in referenced_versions
        ] + [child for child in subfolders if child not in in_use]

    def reclaim(self, in_use: Iterable[str] = ()) -> None:
        """Delete the ``superseded`` folders that were written by this instance."""
        in_use = set(in_use)
        referenced_versions = {parent(folder) for folder in in_use}
        for folder in self._written.keys() - {self.current()}:
            unused = {folder}
            subfolders = self._written.pop(folder)
            if folder in referenced_versions:
                subfolders = subfolders or set(list_children(self.spark, folder))
                unused, self._written[folder] = subfolders - in_use, subfolders & in_use
            for location in unused:
                file_system, path = _locate(self.spark, location)
                file_system.delete(path, True)

    @cached_property
    def _root(self) -> str:
        return qualify_path(self.spark, self.location)
