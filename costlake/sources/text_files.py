"""Text-based sources and sinks: landing bucket JSON, billing files and the CSV export."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, try_validate_utf8

from costlake.model import FILE_LISTING_SCHEMA
from costlake.operators.relational import conform
from costlake.sources.folders import qualify_path
from costlake.sources.tables import Table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
# Multiline CSV files are not splittable, so cap the records per file to keep reads parallel.
_CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "maxRecordsPerFile": "1000000"}
# Null is written as an empty field and '' as "". Spark reads both as null unless nullValue is an unused sentinel.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "nullValue": uuid.uuid4().hex,
    "mode": "FAILFAST",
}


def csv_table(spark: SparkSession, location: str, schema: str) -> Table:
    """Return a table of UTF-8 CSV files with headers that round-trips nulls, blank strings and quotes."""
    return Table(
        spark,
        location,
        schema,
        file_format="csv",
        read_options=_CSV_READ_OPTIONS,
        write_options=_CSV_WRITE_OPTIONS,
    )


def read_landing_bucket(spark: SparkSession, bucket: str) -> DataFrame:
    """Recursively read a bucket's files into the schema of the ``landing_files`` input table.

    Files are opened only if ``file_text`` is used. Spark does not list empty files or names that start with
    '_' or '.'; to expire those as well, also pass a bucket inventory to the jobs.
    """
    return _to_listing(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(bucket),
        bucket,
    )


def stream_landing_bucket(
    spark: SparkSession, bucket: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream a bucket's files as they arrive. This is the streaming equivalent of ``read_landing_bucket``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_listing(
        reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        ).load(bucket),
        bucket,
    )


def read_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Read an object store's Parquet bucket inventory with ``object_name``, ``modified_at`` and ``size_bytes``."""
    return conform(spark.read.parquet(location), FILE_LISTING_SCHEMA)


def list_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """List the data files in ``folders`` by full path, using the inventory schema. No files are opened."""
    files_df = spark.read.format("binaryFile").load(folders)
    return conform(
        files_df.toDF("object_name", "modified_at", "size_bytes", "content"),
        FILE_LISTING_SCHEMA,
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's daily billing files into the schema of the ``export_lines`` input table."""
    lines_df = spark.read.text(folder, pathGlobFilter="*.json")
    return lines_df.select(
        col("_metadata.file_name").alias("export_file"), col("value").alias("line_text")
    )


def _to_listing(files_df: DataFrame, bucket: str) -> DataFrame:
    prefix = qualify_path(files_df.sparkSession, bucket).rstrip("/") + "/"
    return files_df.select(
        substr("path", lit(len(prefix) + 1)).alias("object_name"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("size_bytes"),
        try_validate_utf8(col("content").cast("string")).alias("file_text"),
    )
