"""JDBC access to serving tables in a relational database."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

URL_SETTING = "spark.costlake.jdbc.url"

_MAX_LOAD_ATTEMPTS = 3
_log = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when a table's row count after a load does not match the expected count."""


@dataclass(frozen=True)
class Database:
    """A JDBC database that executors read and write in parallel, using at most ``connections`` connections.

    Table names are interpolated into SQL unescaped, so they must come from configuration and never from data.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database configured for the session. Raises if the JDBC URL is not set."""
        return cls(spark, spark.conf.get(URL_SETTING))

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured for the session, falling back to a new embedded database."""
        return (
            cls.configured(spark)
            if spark.conf.get(URL_SETTING, None)
            else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database. Requires local mode, since other processes cannot access it."""
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(
                f"Set {URL_SETTING} to a database that every executor can reach."
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:costlake_{uuid.uuid4().hex};create=true")

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows, raising on the first failure."""
        with self._statement() as statement:
            for sql in statements:
                statement.execute(sql)

    def create_if_missing(
        self, table: str, schema: str, primary_key: str | None = None
    ) -> None:
        """Create a table if it does not exist, mapping ``schema`` to the database's native column types."""
        self._write(self.spark.read.schema(schema).parquet().limit(0), table, "ignore")
        if primary_key and not self._has_primary_key(table):
            self.execute(
                f'ALTER TABLE {table} ALTER COLUMN "{primary_key}" SET NOT NULL',
                f'ALTER TABLE {table} ADD PRIMARY KEY ("{primary_key}")',
            )

    def reload(self, table: str, df: DataFrame) -> None:
        """Truncate and reload a table, preserving its definition and dependent views.

        Each task inserts in a single transaction, but Spark retries a task whose executor is lost just after the
        commit, which either violates the primary key or duplicates rows. The whole load is therefore retried on
        failure or a row count mismatch, up to ``_MAX_LOAD_ATTEMPTS`` attempts in total. ``df`` is evaluated twice.
        """
        expected_count = df.count()
        for attempts_left in reversed(range(_MAX_LOAD_ATTEMPTS)):
            self.execute(f"TRUNCATE TABLE {table}")
            try:
                self._fill(table, df, expected_count)
                return
            except (Py4JJavaError, PySparkException, RowCountError) as error:
                if not attempts_left:
                    raise
                _log.warning("Loading %s again after a %s", table, type(error).__name__)

    def replace(self, table: str, df: DataFrame) -> None:
        """Drop a table if it exists, recreate it with the schema of ``df``, and load the data."""
        self._write(df.limit(0), table, "overwrite")
        self.reload(table, df)

    def read(self, table: str, split_by: str | None) -> DataFrame:
        """Read a table or view, optionally range-partitioned on ``split_by``, an integer, date or timestamp column."""
        reader = self.spark.read.format("jdbc").options(**self.properties)
        reader = reader.options(url=self.url, dbtable=table, fetchsize=10_000)
        if split_by:
            lower_bound, upper_bound = self._single_row(
                f'SELECT MIN("{split_by}"), MAX("{split_by}") FROM {table}'
            )
            if lower_bound != upper_bound:
                partition_options = {
                    "partitionColumn": split_by,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
                reader = reader.options(
                    numPartitions=self.connections, **partition_options
                )
        return reader.load()

    def _fill(self, table: str, df: DataFrame, expected_count: int) -> None:
        self._write(df, table, "append")
        (actual_count,) = self._single_row(f"SELECT COUNT(*) FROM {table}")
        if int(actual_count) != expected_count:
            raise RowCountError(
                f"{table} holds {actual_count} rows instead of {expected_count}"
            )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").options(**self.properties).mode(mode)
        writer.options(
            url=self.url,
            dbtable=table,
            numPartitions=self.connections,
            batchsize=10_000,
        ).save()

    def _has_primary_key(self, table: str) -> bool:
        with self._statement() as statement:
            metadata = statement.getConnection().getMetaData()
            normalized_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            schema, _, name = normalized_name.rpartition(".")
            with closing(
                metadata.getPrimaryKeys(None, schema or None, name)
            ) as key_columns:
                return key_columns.next()

    def _single_row(self, sql: str) -> list[str | None]:
        """Execute a single-row query and return its values as strings."""
        with self._statement() as statement, closing(
            statement.executeQuery(sql)
        ) as result_set:
            result_set.next()
            return [
                result_set.getString(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement
