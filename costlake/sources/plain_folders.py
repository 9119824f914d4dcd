"""Readers for externally written tables: plain folders of data files without this library's metadata."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import DataType, StringType, StructField, StructType

from costlake.functions.times import parse_day
from costlake.sources.folders import VersionedFolder, list_children, contains_data

# Maps each target type to the source types that can be safely widened to it.
_WIDENINGS = {
    "double": {"float", "tinyint", "smallint", "int", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "string": {"int", "bigint", "date"},
}
_STRICT_READ_OPTIONS = {"mergeSchema": "true", "mode": "FAILFAST"}


def list_data_locations(spark: SparkSession, location: str) -> list[str]:
    """List the entries of a folder that contain data, excluding this library's version folders."""
    entries = (
        entry
        for entry in list_children(spark, location)
        if not VersionedFolder.is_version(entry)
    )
    return [entry for entry in entries if contains_data(spark, entry)]


def read_plain_folder(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str,
    partition_by: str | None,
    column_aliases: Mapping[str, str],
) -> DataFrame | None:
    """Read a folder as ``schema`` without modifying it. Return None if it is missing or contains no data.

    A column may be stored under its own name or its alias in ``column_aliases``. Partition values are read as raw
    strings. A missing column or an incompatible type raises an error instead of being read as nulls.
    """
    locations = list_data_locations(spark, location)
    if not locations:
        return None
    if len({"=" in entry.rpartition("/")[2] for entry in locations}) > 1:
        raise ValueError(
            f"{location} holds data both inside and outside of partition folders."
        )
    reader = spark.read.format(file_format).options(
        basePath=location, **_STRICT_READ_OPTIONS
    )
    try:
        inferred_schema = reader.load(locations).schema
    except (Py4JJavaError, PySparkException) as error:
        raise ValueError(f"{location} cannot be read as {file_format}.") from error
    partition_cols = partition_by, column_aliases.get(partition_by)
    fields = [
        StructField(
            field.name, StringType() if field.name in partition_cols else field.dataType
        )
        for field in inferred_schema
    ]
    source_types = {field.name: field.dataType for field in fields}

    def resolve_column(target: StructField) -> Column:
        names = [
            name
            for name in dict.fromkeys((target.name, column_aliases.get(target.name)))
            if name in source_types
        ]
        if not names:
            raise ValueError(
                f"{location} has no column {target.name}, only {', '.join(source_types)}."
            )
        return coalesce(
            *(_cast_column(name, source_types[name], target.dataType) for name in names)
        ).alias(target.name)

    return (
        reader.schema(StructType(fields))
        .load(locations)
        .select(*map(resolve_column, schema))
    )


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    source = source_type.simpleString()
    target = target_type.simpleString()
    if (source, target) == ("string", "date"):
        return parse_day(col(name))
    if source != target and source not in _WIDENINGS.get(target, ()):
        raise ValueError(
            f"Column {name} is stored as {source} and cannot be read as {target}."
        )
    return col(name).cast(target_type)
