"""Versioned storage for the star schema's dimension and fact tables.

A load may reassign surrogate keys, which would leave old facts referencing the wrong resources. Both tables are
therefore committed atomically with a single marker and always read together.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from costlake.model import DIMENSION_SCHEMA, FACT_SCHEMA
from costlake.operators.relational import conform
from costlake.sources.folders import (
    HIGH_COMPRESSION_CODEC,
    VersionedFolder,
    read_text,
    write_text,
)

DIMENSION = "resource_dimension"
FACTS = "cost_fact"
SCHEMAS = {DIMENSION: DIMENSION_SCHEMA, FACTS: FACT_SCHEMA}


class Star(NamedTuple):
    """A dimension table and the fact table that references its keys."""

    resources: DataFrame
    facts: DataFrame


class StarStore:
    """A versioned star schema at one location. Both tables are empty until the first write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.versions = VersionedFolder(spark, location)

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return VersionedFolder.number(self.versions.current())

    def note(self) -> dict:
        """Return the writer-supplied metadata of the latest version."""
        return self.versions.contents().get("note", {})

    def folders(self, version: int) -> dict[str, str]:
        """Map each table name to its folder for the given version."""
        table_versions = self.versions.contents(version).get("places", {})
        return {
            name: f"{self.versions.folder(number)}/{name}"
            for name, number in table_versions.items()
        }

    def read(self) -> Star:
        """Read the latest committed dimension and fact tables."""
        folders = self.folders(self.version())
        return Star(*(self._load(name, folders.get(name)) for name in SCHEMAS))

    def replace(
        self,
        dimension_df: DataFrame,
        build_facts: Callable[[DataFrame], DataFrame],
        note: dict | None = None,
    ) -> None:
        """Write the dimension, then the facts that ``build_facts`` returns for it, and commit both atomically."""
        table_versions: dict[str, int] = {}
        with self.versions.writing(
            {"note": note or {}, "places": table_versions}
        ) as folder:
            self._save(
                FACTS, build_facts(self._save(DIMENSION, dimension_df, folder)), folder
            )
            table_versions.update(
                dict.fromkeys(SCHEMAS, VersionedFolder.number(folder))
            )

    def update_dimension(self, dimension_df: DataFrame) -> None:
        """Replace the dimension and keep the stored facts. Every existing key must still map to the same resource."""
        table_versions = self.versions.contents().get("places")
        if not table_versions:
            self.replace(dimension_df, lambda _: self._load(FACTS, None))
            return
        with self.versions.writing({"places": table_versions}) as folder:
            self._save(DIMENSION, dimension_df, folder)
            table_versions[DIMENSION] = VersionedFolder.number(folder)

    def published_version(self) -> int:
        """Return the last version that was fully published to readers, or 0 if there is none."""
        return int(read_text(self.spark, f"{self.location}/_PUBLISHED") or 0)

    def mark_published(self, version: int) -> None:
        """Mark a version as published and delete this run's unused folders older than the previously published one."""
        self.versions.reclaim(self._reachable())
        write_text(self.spark, f"{self.location}/_PUBLISHED", str(version))

    def superseded(self) -> list[str]:
        """List the folders no longer referenced by ``read`` or by a catalog."""
        return self.versions.superseded(self._reachable())

    def _reachable(self) -> list[str]:
        """List folders that may be in use: a partial publish can expose any version since the last complete one."""
        versions = range(self.published_version(), self.version() + 1)
        return [
            folder for version in versions for folder in self.folders(version).values()
        ]

    def _load(self, name: str, folder: str | None) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS[name])
        return reader.parquet(folder) if folder else reader.parquet().limit(0)

    def _save(self, name: str, df: DataFrame, version_folder: str) -> DataFrame:
        conform(df, SCHEMAS[name]).write.parquet(
            f"{version_folder}/{name}", compression=HIGH_COMPRESSION_CODEC
        )
        return self._load(name, f"{version_folder}/{name}")
