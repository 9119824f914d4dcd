"""Integration tests for the CLI against the local filesystem."""

import json
import os
from datetime import UTC
from pathlib import Path

import pytest

from costlake.cli import main
from costlake.sources.text_files import read_landing_bucket
from tests.building import (
    add_file,
    utc_time,
    make_df,
    make_landing_file,
    path,
    make_record,
    make_response,
    make_snapshot,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def bucket(tmp_path) -> Path:
    contents = {
        "inbound/vm a%20+_10_00.json": (
            make_record("vm", "10:00", 1.5).encode(),
            "10:01",
        ),
        "inbound/vm_11_55.json": (make_record("vm", "11:55", 4.25).encode(), "11:56"),
        "inbound/retry/db.json": (make_record("db", "10:00", 9.0).encode(), "10:01"),
        # Synthetic payload that is not valid UTF-8.
        "inbound/binary.json": (b"\xff\xfe", "11:56"),
    }
    for name, (content, modified_at) in contents.items():
        file = tmp_path / "cost bucket" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (0, utc_time(modified_at).replace(tzinfo=UTC).timestamp()))
    return tmp_path / "cost bucket"


@pytest.fixture
def on_lake(spark, lake, capsys):
    """Provide a function that runs a subcommand against the test lake and returns its stdout."""

    def run_command(*argv: object) -> str:
        main(
            [*map(str, argv), "--lake", lake.root, "--database", lake.catalog.database],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_lists_bucket_recursively(spark, bucket):
    listing_df = read_landing_bucket(spark, str(bucket)).selectExpr(
        "object_name", "modified_at", "file_text IS NULL"
    )
    assert_rows_equal(
        listing_df,
        [
            ("inbound/vm a%20+_10_00.json", utc_time("10:01"), False),
            ("inbound/vm_11_55.json", utc_time("11:56"), False),
            ("inbound/retry/db.json", utc_time("10:01"), False),
            ("inbound/binary.json", utc_time("11:56"), True),
        ],
    )


def test_refresh_then_query_and_export(lake, bucket, on_lake):
    files_before = sorted(bucket.rglob("*"))
    on_lake("refresh", bucket, "--run-time", "2025-07-11T12:00", "--retire-files")

    assert "|rg-app        |4.25      |" in on_lake(
        "sql", "SELECT * FROM resource_group_totals"
    )
    assert list(Path(on_lake("export").strip().removeprefix("file:")).glob("*.csv"))
    retired_df = lake.retired_files.read().select("object_name")
    assert_rows_equal(
        retired_df, [("inbound/vm a%20+_10_00.json",), ("inbound/retry/db.json",)]
    )
    assert sorted(bucket.rglob("*")) == files_before


@pytest.mark.parametrize(
    "command", [["sql", "SELECT count(*) FROM cost_fact"], ["export"], ["compact"]]
)
def test_command_on_uninitialized_lake_fails_without_writing(lake, on_lake, command):
    with pytest.raises(SystemExit, match="never been loaded"):
        on_lake(*command)
    assert not any(Path(lake.root).iterdir())


def test_watch_loads_bucket_as_stream(lake, bucket, on_lake):
    on_lake("watch", bucket)
    assert_rows_equal(lake.catalog.read("resource_totals"), [("vm", 4.25)])


def test_load_responses(lake, tmp_path, on_lake):
    body = make_response(
        ["UsageDate", "ResourceId", "PreTaxCost"], [[20250711, path("vm"), 2.5]]
    )
    add_file(tmp_path, "cost_responses", [(1, "sub-0", utc_time("10:00"), 200, body)])
    on_lake("load-responses", tmp_path / "cost_responses.parquet")
    assert_rows_equal(lake.catalog.read("resource_group_totals"), [(None, 2.5)])


def test_load_topic_with_one_series_per_name(lake, tmp_path, on_lake):
    payloads = [
        make_record("vm", "10:00", 2.0, group="a"),
        make_record("vm", "10:05", 3.0, group="b"),
    ]
    add_file(
        tmp_path,
        "cost_messages",
        [
            (offset, utc_time("10:06"), payload)
            for offset, payload in enumerate(payloads)
        ],
    )
    on_lake(
        "load-topic", "--topic", tmp_path / "cost_messages.parquet", "--series-by-name"
    )
    assert_rows_equal(
        lake.gold.read().select("status", "pct_change"),
        [("Ativo", 0.0), ("Ativo", 50.0)],
    )


def test_backfill_then_compact(lake, tmp_path, on_lake):
    record = {"PreTaxCost": 1.25, "UsageDate": 20250104, "ResourceId": path("vm")}
    records = [
        {**record, "_id": {"$oid": "a"}},
        {**record, "_id": {"$oid": "a"}},
        {**record, "_id": {"$oid": "b"}},
        record,
    ]
    (tmp_path / "2025-01-05.json").write_text(
        "\n".join([*map(json.dumps, records), "", "not json"])
    )

    assert on_lake("backfill", tmp_path) == "1 rows added to bronze\n"
    assert on_lake("backfill", tmp_path) == "0 rows added to bronze\n"
    on_lake("compact")
    assert_rows_equal(
        lake.bronze.read(),
        [(3.75, "2025-01-04T00:00", None, path("vm"), None, "2025-01-04")],
    )
    assert_rows_equal(lake.bad_lines.read(), [("2025-01-05.json", "not json")])
    assert on_lake("superseded").endswith("bronze/version=000000001\n")


def test_inventory_allows_hidden_and_empty_files_to_expire(
    lake, bucket, tmp_path, on_lake
):
    object_names = ["inbound/_x.json", "inbound/.x.json", "inbound/empty.json"]
    add_file(
        tmp_path,
        "landing_files",
        [make_landing_file(name, "", "10:00") for name in object_names],
    )
    args = (
        bucket,
        "--inventory",
        tmp_path / "landing_files.parquet",
        "--run-time",
        "2025-07-11T12:00",
    )
    cleanup_output = on_lake("cleanup", *args)
    assert (
        all(name in cleanup_output for name in object_names)
        and lake.retired_files.read().isEmpty()
    )

    on_lake("refresh", *args, "--retire-files")
    assert_rows_equal(
        lake.retired_files.read().select("object_name"),
        [(name,) for name in object_names],
    )
    assert "inbound" not in on_lake("cleanup", *args)


def test_scheduled_jobs_resume_from_imported_history(
    spark, lake, tmp_path, on_lake, capsys
):
    history = [
        make_snapshot("vm", "2025-07-01T10:00", 1.0),
        make_snapshot("vm", "2025-07-01T11:00", 4.0),
    ]
    make_df(spark, "bronze_costs", history).write.orc(
        str(tmp_path / "old"), partitionBy="data_ref"
    )
    on_lake("import-bronze", tmp_path / "old", "--layer-format", "orc")
    for time in ("10:00", "10:05"):
        add_file(
            tmp_path,
            "usage_charges",
            [
                (
                    int(time[-1]),
                    utc_time(time),
                    utc_time(time),
                    0.5,
                    "rg-app",
                    path("vm"),
                    "BRL",
                )
            ],
        )
        topic = on_lake(
            "poll",
            tmp_path / "usage_charges.parquet",
            "--run-time",
            utc_time(time).isoformat(),
        ).strip()
        on_lake("land", "--topic", topic)
        on_lake(
            "refresh-landed",
            "--run-time",
            utc_time(time).isoformat(),
            "--publish-changes",
        )

    assert_rows_equal(lake.catalog.read("resource_totals"), [("vm", 4.5)])
    assert on_lake("changes").count("|insert") == 2
    on_lake("archive")
    assert (lake.bronze.read().count(), on_lake("closes")) == (
        3,
        "2 ingest days applied\n",
    )

    add_file(
        tmp_path,
        "daily_exports",
        [("a", "f.json", 3.5, 20250710, "rg-app", path("vm"), "BRL")],
    )
    exports_path = str(tmp_path / "daily_exports.parquet")
    main(
        [
            "alerts",
            exports_path,
            "--factor",
            "1",
            "--topic",
            topic,
            "--location",
            str(tmp_path / "alerts"),
        ],
        spark,
    )
    assert "|0.5      |0.25       |2025-07-11" in capsys.readouterr().out
