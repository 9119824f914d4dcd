"""The serving database in the Spark catalog, which exposes named tables and views to analysts."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from costlake.sources.folders import qualify_path


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Catalog:
    """A catalog database, created lazily when the first table is published."""

    spark: SparkSession
    database: str
    location: str

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def publish(self, name: str, schema: str, table_dir: str) -> None:
        """Register a directory of Parquet files as an external table.

        If the table exists, only its location is updated. This preserves its definition and dependent views,
        and readers never see an empty or partially loaded table.
        """
        db_path, table_path = (
            _quote_literal(qualify_path(self.spark, path))
            for path in (self.location, table_dir)
        )
        qualified_name = self.full_name(name)
        if self.has(name):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {table_path}")
        else:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {db_path}"
            )
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({schema}) USING parquet LOCATION {table_path}"
            )

    def withdraw(self, name: str) -> None:
        """Drop a published table if it exists, without deleting its data files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")

    def define_view(self, name: str, sql: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {sql}")

    def has(self, name: str) -> bool:
        """Return whether a table or view with the given name exists."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.table(self.full_name(name))

    def query(
        self, sql: str, names: Iterable[str], parameters: dict | None = None
    ) -> DataFrame:
        """Run a read-only query in which ``names`` resolve to this database's tables and views.

        The SQL is wrapped in parentheses, where Spark's grammar only accepts a query, so DDL and DML are rejected.
        This is not access control: the query can still read any data and call any function available to the session.
        """
        ctes = ", ".join(
            f"{_quote_identifier(name)} AS (SELECT * FROM {self.full_name(name)})"
            for name in names
        )
        body = sql.strip().removesuffix(";")
        try:
            return self.spark.sql(f"WITH {ctes} (\n{body}\n)", parameters)
        except ParseException as error:
            error_message = str(error).partition("SQLSTATE")[0].strip()
            raise ValueError(
                f"Not a single read-only query: {error_message}"
            ) from error
