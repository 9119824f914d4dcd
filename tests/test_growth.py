"""Tests that shuffle volume and per-task memory scale well as history grows. All test data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    spark_partition_id,
    when,
)
from costlake.models.linear_forecast import forecast_latest_day
from costlake.operators import star
from costlake.operators.bronze import with_expiry
from costlake.operators.gold import gold
from costlake.operators.lifecycle import get_latest_snapshots, vanished_resources
from costlake.operators.relational import null_safe_join
from costlake.operators.reports import LATEST_FACTS_SQL, run_report
from costlake.operators.silver import silver
from costlake.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    TASK_ROWS_SETTING,
    get_latest_rows,
    lookup_join,
)
from costlake.operators.snapshots import deduplicate_snapshots
from costlake.plans import serving
from costlake.queries import all_queries
from costlake.queries.workspace import build_bronze_lake
from costlake.sources.folders import materialize
from tests.building import make_df, path, settings
from tests.comparing import assert_matches_plain_sql, assert_rows_equal
from tests.measuring import (
    get_physical_plan,
    get_max_rows_per_sorting_scan_task,
    count_rows_shuffled,
)

ROWS, RESOURCES = 20_000, 200
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_TASKS_CONF = {
    **NO_BROADCAST_CONF,
    SKEW_THRESHOLD_SETTING: "500",
    TASK_ROWS_SETTING: "1000",
}
MANY_PARTITIONS_CONF = {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "64"}
FULL_SPLITS_CONF = {"spark.sql.files.minPartitionNum": "1"}


@pytest.fixture(scope="module")
def bronze(spark):
    """Build bronze snapshots with 50 polls per resource on each of two days, ordered by poll time."""
    poll_index = floor(col("id") / RESOURCES)
    day = when(poll_index < 50, "2025-07-01").otherwise("2025-07-11")
    df = spark.range(0, ROWS, 1, 1).select(
        (col("id") / 7).alias("pre_tax_cost"),
        format_string("%sT10:%02d", day, poll_index % 50).alias("usage_date"),
        lit("rg-app").alias("resource_group"),
        format_string(path("vm-%d"), col("id") % RESOURCES).alias("resource_id"),
        lit("BRL").alias("currency"),
        day.alias("data_ref"),
    )
    return materialize(df)


def get_max_partition_rows(df) -> int:
    return (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
        .max()
    )


def test_bronze_files_are_sorted_by_resource_id(lake, bronze):
    lake.bronze.replace(bronze)
    for file in lake.bronze.read().inputFiles():
        resource_ids = (
            pq.ParquetFile(file.removeprefix("file://"))
            .read()["resource_id"]
            .to_pylist()
        )
        assert resource_ids == sorted(resource_ids)


def test_silver_partitions_are_sized_by_row_count(spark, bronze):
    with settings(spark, SMALL_TASKS_CONF):
        assert get_max_partition_rows(silver(bronze)) < ROWS / 8


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_with_small_partitions_matches_null_safe_join(spark, how):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key", "id"
    )
    lookup_df = make_df(
        spark, "key bigint, label string", [(None, "hot"), (2, "cold"), (3, "unused")]
    )
    with settings(spark, SMALL_TASKS_CONF):
        joined_df = lookup_join(df, lookup_df, ["key"], how)
        assert_rows_equal(joined_df, null_safe_join(df, lookup_df, ["key"], how))
        assert get_max_partition_rows(joined_df) < 1500


def test_latest_snapshots_avoid_shuffling_full_history(spark, bronze):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            count_rows_shuffled(spark, lambda: get_latest_snapshots(bronze).collect())
            < ROWS / 4
        )


def test_with_expiry_avoids_shuffling_full_history(spark, bronze):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            count_rows_shuffled(spark, lambda: with_expiry(bronze, 3).toArrow())
            < ROWS / 4
        )


def test_forecast_shuffles_each_snapshot_once(spark, bronze):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **shuffle_conf}):
        assert (
            count_rows_shuffled(
                spark,
                lambda: forecast_latest_day(deduplicate_snapshots(bronze)).collect(),
            )
            < 1.1 * ROWS
        )


@pytest.mark.parametrize(
    "name",
    [
        "gold_change_feed",
        "last_observation",
        "vanished_resources",
        "bronze_retention",
        "current_state",
        "forecast_next",
        "bronze_compaction",
        "resource_cost_detail",
    ],
)
def test_large_table_plans_match_reference_sql(spark, awkward_dir, name):
    with settings(
        spark,
        {**NO_BROADCAST_CONF, SKEW_THRESHOLD_SETTING: "12", TASK_ROWS_SETTING: "100"},
    ):
        assert_matches_plain_sql(
            all_queries()[name](spark, awkward_dir), name, awkward_dir
        )


def test_build_bronze_lake_avoids_shuffle_for_few_date_partitions(
    spark, bronze, tmp_path
):
    bronze.write.parquet(f"{tmp_path}/bronze_costs.parquet")
    lakes = []
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            count_rows_shuffled(
                spark, lambda: lakes.append(build_bronze_lake(spark, str(tmp_path)))
            )
            < ROWS / 100
        )
    assert_rows_equal(lakes[0].bronze.read(), bronze)


def test_inactive_resources_avoid_shuffling_full_history(spark, bronze):
    history_df = bronze.union(
        bronze.limit(1).withColumn("usage_date", lit("2025-07-11T11:00"))
    )
    inactive_rows = []
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            count_rows_shuffled(
                spark,
                lambda: inactive_rows.extend(vanished_resources(history_df).collect()),
            )
            < ROWS / 4
        )
    assert [row.minutes_missing for row in inactive_rows] == [11] * (RESOURCES - 1)


def test_merge_dimension_limits_rows_sorted_per_task(spark, lake, bronze):
    gold_df = materialize(gold(silver(bronze)).repartition(20))
    with settings(spark, FULL_SPLITS_CONF):
        assert (
            get_max_rows_per_sorting_scan_task(
                spark, lambda: serving.merge_dimension(lake, gold_df)
            )
            < ROWS / 4
        )


def test_build_dimension_limits_rows_sorted_per_task(spark, bronze):
    gold_df = materialize(gold(silver(bronze)).repartition(20))
    with settings(
        spark, {**FULL_SPLITS_CONF, "spark.sql.files.maxPartitionBytes": "256m"}
    ):
        assert (
            get_max_rows_per_sorting_scan_task(
                spark, lambda: star.build_dimension(gold_df).collect()
            )
            < ROWS / 4
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "256m"


def test_timeline_is_sorted_in_partitions_sized_by_row_count(spark, bronze, tmp_path):
    bronze.write.parquet(f"{tmp_path}/bronze_costs.parquet")
    with settings(spark, SMALL_TASKS_CONF):
        timeline_df = all_queries()["timeline"](spark, str(tmp_path))
        assert get_max_partition_rows(timeline_df) < ROWS / 10
        sort_keys = [
            (-row.usage_ts.timestamp(), row.resource_name)
            for row in timeline_df.collect()
        ]
    assert len(sort_keys) == ROWS and sort_keys == sorted(sort_keys)


def test_gold_adds_derived_columns_after_join(spark, bronze):
    with settings(spark, NO_BROADCAST_CONF):
        plan_below_join = get_physical_plan(
            gold(materialize(silver(bronze)))
        ).partition("Join")[2]
    assert (
        plan_below_join
        and "trend" not in plan_below_join
        and "usage_epoch" not in plan_below_join
    )


def test_latest_snapshots_are_filtered_and_deduplicated_in_one_shuffle(spark, bronze):
    with settings(spark, NO_BROADCAST_CONF):
        latest_df = get_latest_snapshots(bronze)
        assert count_rows_shuffled(spark, latest_df.collect) < 1.5 * RESOURCES
        assert latest_df.count() == RESOURCES


def test_latest_rows_are_exact_and_balanced_when_prefilter_passes_all_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("costlake.operators.skew._FILTER_BYTES", 0)
    edge_case_rows = [
        (None, 1),
        (None, 2),
        (None, 2),
        ("untimed", None),
        ("mixed", None),
        ("mixed", 1),
        ("hot", 6),
    ]
    hot_key_df = spark.range(0, 4000, 1, 8).selectExpr("'hot' AS key", "7 AS time")
    with settings(spark, {**SMALL_TASKS_CONF, "spark.sql.files.minPartitionNum": "16"}):
        latest_df = get_latest_rows(
            hot_key_df.union(make_df(spark, "key string, time int", edge_case_rows)),
            ["key"],
            "time",
        )
        assert_rows_equal(
            latest_df,
            [
                (None, 2),
                (None, 2),
                ("untimed", None),
                ("mixed", 1),
                *[("hot", 7)] * 4000,
            ],
        )
        assert get_max_partition_rows(latest_df) < 1500


def test_forecast_key_lookup_does_not_broadcast_dimension(
    spark, lake, bronze, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df, *args):
        plans.append(get_physical_plan(df))
        return materialize(df, *args)

    monkeypatch.setattr(serving, "materialize", capture_plan_and_materialize)
    serving.load_star_from_bronze(lake, bronze)
    (key_lookup_plan,) = (plan for plan in plans if "resource_key" in plan)
    assert "Join" in key_lookup_plan and "Broadcast" not in key_lookup_plan
    resources_df, facts_df = lake.star.read()
    assert_rows_equal(
        facts_df, star.facts(gold(materialize(silver(bronze))), resources_df)
    )


def test_dimension_over_row_limit_is_not_broadcast_despite_small_byte_size(
    spark, bronze
):
    gold_df = materialize(gold(silver(bronze)).where("cost < 100"))
    resources_df = materialize(star.build_dimension(gold_df))
    broadcast_join_df = star.facts(gold_df, resources_df)
    assert "Broadcast" in get_physical_plan(broadcast_join_df)
    with settings(
        spark, {SKEW_THRESHOLD_SETTING: "500", TASK_ROWS_SETTING: str(RESOURCES // 4)}
    ):
        facts_df = star.facts(gold_df, resources_df)
        assert "Broadcast" not in get_physical_plan(facts_df)
        assert_rows_equal(facts_df, broadcast_join_df)


def test_latest_facts_query_avoids_sort(spark):
    columns = (
        f"id % {RESOURCES} AS resource_key",
        f"timestamp_seconds(id DIV {2 * RESOURCES}) AS usage_ts",
        "id",
    )
    facts_df = materialize(spark.range(ROWS).selectExpr(*columns))
    with settings(spark, NO_BROADCAST_CONF):
        latest_df = run_report(LATEST_FACTS_SQL, facts=facts_df)
        assert "Sort" not in get_physical_plan(latest_df)
        assert_rows_equal(latest_df, facts_df.where(col("id") >= ROWS - 2 * RESOURCES))
