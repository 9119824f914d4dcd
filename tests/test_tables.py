"""Tests for file-backed tables: atomic writes, retention and cleanup."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from costlake.operators.relational import get_max_row_per_key
from costlake.sources import folders
from costlake.sources.tables import Table, UpsertTable
from costlake.sources.text_files import csv_table
from tests.building import make_arrow_table, utc_time, make_df, to_local_path
from tests.comparing import assert_rows_equal, to_tuples

SCHEMA = "name string, amount int, day date"
MONDAY = date(2025, 7, 7)
TUESDAY = date(2025, 7, 8)


def keep_greatest(rows):
    return get_max_row_per_key(rows, ["name"], ["amount"])


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


@pytest.mark.parametrize("kind", [Table, UpsertTable])
def test_missing_table_reads_as_empty_and_is_not_created(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "missing"), SCHEMA, "day")
    assert table.read().dtypes == [
        ("name", "string"),
        ("amount", "int"),
        ("day", "date"),
    ]
    assert table.read().isEmpty()
    assert not any(tmp_path.iterdir())


def test_table_can_be_replaced_from_its_own_rows(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, "day")
    table.append(rows(("a", 1, MONDAY), ("b", 2, TUESDAY)))
    table.replace(table.read().filter("amount = 2"))
    assert_rows_equal(table.read(), [("b", 2, TUESDAY)])


def test_failed_replace_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1, MONDAY)))
    failing_expr = when(col("id") == 7, raise_error(lit("lost"))).otherwise("b")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(8).withColumns(
                {"name": failing_expr, "amount": lit(2), "day": lit(MONDAY)}
            )
        )
    assert_rows_equal(table.read(), [("a", 1, MONDAY)])

    table.replace(rows(("c", 3, MONDAY)))
    assert_rows_equal(table.read(), [("c", 3, MONDAY)])


def test_append_ignores_files_staged_by_interrupted_write(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    staging_dir = (
        to_local_path(table.folder())
        / "_temporary"
        / "0"
        / "task_202507110000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(SCHEMA, [("a", 1, MONDAY)]), staging_dir / "part-00000.parquet"
    )

    table.append_unseen(rows(("a", 1, MONDAY)), ["name"])
    assert_rows_equal(table.read(), [("a", 1, MONDAY)])


def test_append_unseen_treats_nulls_as_equal(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, "day")
    initial_records = [("a", 1, MONDAY), (None, None, None)]
    table.append_unseen(
        rows(*initial_records, *initial_records), ["name", "day"], narrow_by=["day"]
    )
    table.append_unseen(
        rows(*initial_records, ("a", 2, TUESDAY)), ["name", "day"], narrow_by=["day"]
    )
    assert_rows_equal(table.read(), [*initial_records, ("a", 2, TUESDAY)])


def test_arbitrary_string_partition_values_round_trip(spark, tmp_path):
    records = [(1, ""), (2, "007"), (3, "a/b=c%20"), (4, "2025-7-1"), (5, "a:")]
    table = Table(spark, str(tmp_path), "n int, label string", "label")
    table.replace(make_df(spark, table.schema, records))
    assert_rows_equal(table.read(), records)
    assert_rows_equal(table.read_newest(), [(5, "a:")])

    initial_loads = table.loads()
    table.append(make_df(spark, table.schema, [(6, "a/b=c%20"), (7, "a b")]))
    assert {load.partition for load in initial_loads.values()} == {
        label for _, label in records
    }
    new_loads = [
        load for name, load in table.loads().items() if name not in initial_loads
    ]
    assert_rows_equal(table.read_loads(new_loads), [(6, "a/b=c%20"), (7, "a b")])


def test_cleanup_removes_only_versions_from_same_run(spark, tmp_path, rows):
    Table(spark, str(tmp_path), SCHEMA).replace(rows(("earlier run", 0, MONDAY)))
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path), SCHEMA)
    for amount in range(4):
        table.replace(rows(("this run", amount, MONDAY)))

    assert [table.versions.number(folder) for folder in table.versions.started()] == [
        1,
        4,
        5,
    ]
    assert [table.versions.number(folder) for folder in table.superseded()] == [1, 4]
    assert (tmp_path / "notes.txt").exists()


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "day")
    table.upsert(
        rows(("a", 1, MONDAY), ("b", 1, TUESDAY), ("c", 9, TUESDAY)), keep_greatest
    )
    (monday_file,) = (file for file in table.read().inputFiles() if str(MONDAY) in file)

    for amount in range(2, 6):
        rewritten_df = table.upsert(
            rows(("b", amount, TUESDAY), ("c", amount, TUESDAY)), keep_greatest
        )
    assert_rows_equal(rewritten_df, [("b", 5, TUESDAY), ("c", 9, TUESDAY)])
    assert_rows_equal(
        table.read(), [("a", 1, MONDAY), ("b", 5, TUESDAY), ("c", 9, TUESDAY)]
    )
    assert monday_file in table.read().inputFiles()
    assert len(table.superseded()) == 1


def test_upsert_path_lookups_do_not_grow_with_version_count(
    spark, tmp_path, rows, monkeypatch
):
    def count_path_lookups(num_versions: int) -> int:
        table_dir = tmp_path / str(num_versions)
        for version in range(1, num_versions):
            (table_dir / f"version={version:09d}" / f"day={MONDAY}").mkdir(parents=True)
            (table_dir / f"version={version:09d}" / "_COMPLETE").write_text(
                '{"places": {}}'
            )
        UpsertTable(spark, str(table_dir), SCHEMA, "day").upsert(
            rows(("a", 1, MONDAY)), keep_greatest
        )
        visited_paths = []
        original_locate = folders._locate
        with monkeypatch.context() as patch:
            patch.setattr(
                folders,
                "_locate",
                lambda *args: visited_paths.append(args[1]) or original_locate(*args),
            )
            UpsertTable(spark, str(table_dir), SCHEMA, "day").upsert(
                rows(("a", 2, MONDAY)), keep_greatest
            )
        assert not any("version=*" in pattern for pattern in visited_paths)
        return len(visited_paths)

    assert count_path_lookups(20) == count_path_lookups(2_000)


def test_crash_between_version_hint_and_commit_marker_keeps_previous_version(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1, MONDAY)), {"built": "first"})
    folders.make_folder(spark, table.versions.folder(2))
    folders.write_text(spark, f"{tmp_path}/{table.versions.HINT}", "2")
    assert (table.version(), table.note(), table.read().count()) == (
        1,
        {"built": "first"},
        1,
    )
    table.replace(rows())
    assert (table.version(), table.note(), table.read().count()) == (
        3,
        {"built": "first"},
        0,
    )


def test_partition_stays_empty_after_upsert_removes_its_last_row(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "day")
    table.upsert(rows(("a", 1, MONDAY)), keep_greatest)
    table.upsert(rows(("a", 1, MONDAY), ("a", 2, TUESDAY)), keep_greatest)
    assert_rows_equal(table.read(), [("a", 2, TUESDAY)])


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        'say "hi", bye',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#",
        "null",
        "𠮷é",
    ]
    records = [
        (text, 1.2345678901234567 * 10.0 ** (-20 * n), utc_time("10:05"), text)
        for n, text in enumerate(texts)
    ]
    records.append((None, None, None, None))
    table = csv_table(
        spark,
        str(tmp_path),
        "first string, cost double, usage_ts timestamp, last string",
    )
    table.replace(make_df(spark, table.schema, records).coalesce(1))

    assert to_tuples(table.read()) == records
    (file,) = to_local_path(table.folder()).glob("*.csv")
    assert file.read_text(encoding="utf-8").startswith("first,cost,usage_ts,last\n")


def test_scratch_folder_is_created_in_checkpoint_dir_and_removed_on_scope_exit(spark):
    unscoped_dir = folders.create_scratch_folder(spark)
    with folders.scratch_scope():
        scoped_dir = folders.create_scratch_folder(spark)
        assert to_local_path(scoped_dir).is_dir()
    assert folders.parent(scoped_dir) == spark.conf.get("spark.checkpoint.dir")
    assert (
        to_local_path(unscoped_dir).is_dir() and not to_local_path(scoped_dir).exists()
    )


def test_create_scratch_folder_raises_on_cluster_without_shared_storage(
    spark, monkeypatch
):
    monkeypatch.setattr(folders, "SHARED_FOLDER_SETTING", "spark.costlake.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        folders.create_scratch_folder(spark)
