"""Tests for relational database loads and reads, using an embedded database."""

import pytest
from py4j.protocol import Py4JJavaError

from costlake.sources.database import URL_SETTING, Database
from tests.building import utc_time, make_df, settings
from tests.comparing import assert_rows_equal, to_tuples

SCHEMA = "resource_key bigint, resource_name string"
NAME_ROWS = [(-4, None), (1, ""), (2, " edge "), (50, "𠮷" * 20_000)]


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)


def test_reload_preserves_primary_key_and_dependent_views(spark, database):
    database.create_if_missing("resources", SCHEMA, primary_key="resource_key")
    database.execute("CREATE VIEW shown AS SELECT * FROM resources")
    database.reload("resources", make_df(spark, SCHEMA, [(99, "stale")]))

    database.create_if_missing("resources", SCHEMA, primary_key="resource_key")
    database.reload("resources", make_df(spark, SCHEMA, NAME_ROWS))
    assert_rows_equal(database.read("shown", split_by="resource_key"), NAME_ROWS)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute('INSERT INTO resources ("resource_key") VALUES (1)')


def test_reload_inserts_nothing_if_truncate_fails(spark, database):
    database.create_if_missing("resources", SCHEMA, primary_key="resource_key")
    database.reload("resources", make_df(spark, SCHEMA, [(99, "kept")]))
    database.execute("CREATE TABLE dependants (parent BIGINT REFERENCES resources)")

    with pytest.raises(Py4JJavaError, match="TRUNCATE"):
        database.reload("resources", make_df(spark, SCHEMA, NAME_ROWS))
    assert_rows_equal(
        database.read("resources", split_by="resource_key"), [(99, "kept")]
    )


@pytest.mark.parametrize("primary_key", [None, "resource_key"])
def test_reload_retries_after_duplicate_task_writes(
    spark, database, monkeypatch, primary_key
):
    database.create_if_missing("facts", SCHEMA, primary_key)
    original_write = Database._write
    writes_per_attempt = [2, 1]

    def write_with_duplicates(self, df, table, mode):
        for _ in range(writes_per_attempt.pop(0)):
            original_write(self, df, table, mode)

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    database.reload("facts", make_df(spark, SCHEMA, NAME_ROWS))
    assert_rows_equal(database.read("facts", split_by="resource_key"), NAME_ROWS)


def test_reload_raises_on_persistent_failure(spark, database):
    database.create_if_missing("resources", SCHEMA, primary_key="resource_key")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.reload(
            "resources", make_df(spark, SCHEMA, [(1, "a"), (1, "b")]).coalesce(1)
        )


def test_replace_overwrites_schema_and_preserves_exact_values(spark, database):
    database.replace("facts", make_df(spark, SCHEMA, NAME_ROWS))
    facts = [(1, 1.3e-200, utc_time("10:05"))] * 2
    for _ in range(2):
        database.replace(
            "facts",
            make_df(
                spark, "resource_key bigint, cost double, usage_ts timestamp", facts
            ),
        )
    assert to_tuples(database.read("facts", split_by="resource_key")) == facts


@pytest.mark.parametrize("connections", [1, 3, 8])
def test_partitioned_read_returns_each_row_exactly_once(spark, database, connections):
    rows = [*NAME_ROWS, (None, "keyless"), (2, "again")]
    database.replace("facts", make_df(spark, SCHEMA, rows))
    assert_rows_equal(
        Database(spark, database.url, connections=connections).read(
            "facts", "resource_key"
        ),
        rows,
    )


def test_reads_database_url_from_session_config(spark, database):
    with settings(spark, {URL_SETTING: database.url}):
        assert Database.of_session(spark).url == database.url


def test_rejects_embedded_database_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=URL_SETTING):
        Database.of_session(spark)
