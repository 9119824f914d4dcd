"""Scalability tests for skew handling, scan pruning and bounded filter value lists."""

import re
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    format_string,
    lag,
    lit,
    spark_partition_id,
    when,
)

from costlake.model import NAME_KEY_COLUMNS
from costlake.operators import star
from costlake.operators.closes import daily_close, get_top_resources_per_group
from costlake.operators.gold import gold
from costlake.operators.ordering import with_previous, with_running_sums
from costlake.operators.relational import (
    null_safe_join,
    filter_latest_partition,
    build_pruning_filter,
)
from costlake.operators.silver import silver
from costlake.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    detect_skewed_keys,
    lookup_join,
)
from costlake.operators.snapshots import parse_snapshots
from costlake.operators.usage import assign_charges_to_polls, build_poll_messages
from costlake.sources.folders import materialize
from costlake.sources.inputs import read_bronze
from tests.building import utc_time, make_df, path, settings, make_snapshot
from tests.comparing import assert_matches_plain_sql, assert_rows_equal
from tests.measuring import get_physical_plan

NUM_ROWS = 60_000
# Lower the thresholds so that small test tables get the same query plans as very large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SKEW_THRESHOLD_SETTING: "1000",
}


@pytest.fixture(scope="module")
def hot_bronze(spark):
    """Build skewed bronze data in which the resource 'hot' accounts for a third of the rows."""
    resource_name = when(col("id") % 3 == 0, "hot").otherwise(
        format_string("vm-%d", col("id") % 499)
    )
    minute = col("id") % 1000
    df = spark.range(0, NUM_ROWS, 1, 8).select(
        (col("id") / 7).alias("pre_tax_cost"),
        format_string("2025-07-11T%02d:%02d", floor(minute / 60), minute % 60).alias(
            "usage_date"
        ),
        lit("rg-app").alias("resource_group"),
        format_string(path("%s"), resource_name).alias("resource_id"),
        lit("BRL").alias("currency"),
        lit("2025-07-11").alias("data_ref"),
    )
    return materialize(df)


def assert_no_partition_skew(df) -> None:
    rows_per_partition = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 10


@pytest.mark.parametrize("crowded_rows", ["0", "12"])
def test_skew_handling_matches_reference_sql(spark, awkward_dir, crowded_rows):
    bronze_df = read_bronze(spark, awkward_dir)
    latest_day_df = filter_latest_partition(bronze_df, "data_ref")
    with settings(spark, {**CLUSTER_LIKE_CONF, SKEW_THRESHOLD_SETTING: crowded_rows}):
        assert (
            detect_skewed_keys(parse_snapshots(latest_day_df), NAME_KEY_COLUMNS)
            is not None
        )
        assert_matches_plain_sql(
            gold(materialize(silver(bronze_df))), "gold_history", awkward_dir
        )
        assert_matches_plain_sql(
            silver(latest_day_df, NAME_KEY_COLUMNS), "silver_newest_day", awkward_dir
        )


@pytest.mark.parametrize("hot_minute", [None, "2025-07-11T00:30"])
def test_hot_key_does_not_skew_partitions_even_with_identical_timestamps(
    spark, hot_bronze, hot_minute
):
    usage_date = coalesce(
        when(col("resource_id").endswith("hot"), lit(hot_minute)), "usage_date"
    )
    bronze_df = hot_bronze.withColumn("usage_date", usage_date)
    baseline_df = materialize(silver(bronze_df))
    with settings(spark, CLUSTER_LIKE_CONF):
        silver_df = silver(bronze_df)
        assert_no_partition_skew(silver_df)
        assert_rows_equal(silver_df, baseline_df)
        assert_no_partition_skew(gold(baseline_df))


def test_silver_shuffles_once_by_default(hot_bronze):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", get_physical_plan(silver(hot_bronze))
    )
    assert shuffle_keys == ["_hash"]


def test_poll_time_range_is_pushed_down_to_scan(spark):
    charges_df = materialize(
        make_df(
            spark,
            "usage_charges",
            [(1, utc_time("10:00"), utc_time("10:00"), 1.0, "rg", "vm", "BRL")],
        )
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(
            build_poll_messages(charges_df, utc_time("2025-07-11T10:00:30"))
        )
    assert "GreaterThanOrEqual(used_at," in plan and "LessThan(used_at," in plan


def test_hot_key_does_not_skew_star_schema_joins(spark, hot_bronze):
    gold_df = materialize(gold(silver(hot_bronze)))
    resources_df = materialize(star.build_dimension(gold_df))
    facts_df = materialize(star.facts(gold_df, resources_df))
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_no_partition_skew(star.facts(gold_df, resources_df))
        assert_no_partition_skew(star.build_cost_detail(resources_df, facts_df))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_null_safe_join(spark, how):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key", "id"
    )
    lookup_df = make_df(
        spark, "key bigint, label string", [(None, "hot"), (2, "cold"), (3, "unused")]
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_rows_equal(
            lookup_join(df, lookup_df, ["key"], how),
            null_safe_join(df, lookup_df, ["key"], how),
        )


def test_write_from_many_partitions_avoids_small_files(spark, lake, hot_bronze):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        lake.bronze.replace(hot_bronze.repartition(64))
    assert len(lake.bronze.read().inputFiles()) == 1


def test_top_resources_limit_is_applied_before_shuffle(hot_bronze):
    plan = get_physical_plan(
        get_top_resources_per_group(daily_close(parse_snapshots(hot_bronze)))
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize("within", [(), ("team",)])
def test_range_partitioned_running_sums_and_lags_match_window_functions(spark, within):
    rng = Random(3)
    teams = [None] * 6 + ["big"] * 6 + list("abcdef")
    records = [
        (n, rng.choice(teams), rng.choice([None, *range(20)])) for n in range(3000)
    ]
    df = make_df(spark, "id int, team string, score int", records)
    order_by = [desc_nulls_last("score"), "id"]
    window = Window.partitionBy(*within).orderBy(*order_by)
    expected_sums_df = df.withColumns(
        {"place": count("*").over(window), "so_far": F.sum("id").over(window)}
    )
    expected_lag_df = df.withColumn(
        "previous_score", lag("score").over(Window.partitionBy(*within).orderBy("id"))
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_rows_equal(
            with_running_sums(df, order_by, within, place=lit(1), so_far=col("id")),
            expected_sums_df,
        )
        assert_rows_equal(with_previous(df, "score", ["id"], within), expected_lag_df)


def test_pruning_filter_reads_only_partitions_and_minutes_in_batch(spark, lake):
    snapshots = [
        make_snapshot("vm", "10:00", 1.0),
        make_snapshot("vm", "10:05", 1.0),
        make_snapshot("vm", "2025-07-10T10:00", 1.0),
    ]
    lake.bronze.append(make_df(spark, "bronze_costs", snapshots))
    pruned_df = lake.bronze.read().filter(
        build_pruning_filter(
            make_df(spark, "bronze_costs", snapshots[:1]), ["data_ref", "usage_date"]
        )
    )

    assert_rows_equal(pruned_df, snapshots[:1])
    plan = get_physical_plan(pruned_df)
    assert (
        "EqualTo(usage_date,2025-07-11T10:00)" in plan
        and "PartitionFilters: []" not in plan
    )
    assert {file.split("/")[-3] for file in lake.bronze.read_newest().inputFiles()} == {
        "data_ref=2025-07-11"
    }


@pytest.mark.parametrize(("batch_size", "kept"), [(3, 3), (4, 10), (31, 100)])
def test_pruning_filter_is_less_selective_above_distinct_value_limit(
    spark, batch_size, kept
):
    stored_df = spark.range(100).withColumn("tens", floor(col("id") / 10))
    batch_df = stored_df.filter(col("id") < batch_size)
    assert (
        stored_df.filter(build_pruning_filter(batch_df, ["tens", "id"], most=3)).count()
        == kept
    )


def test_long_lookback_assigns_charges_to_all_polls_without_join(spark):
    charges_df = make_df(
        spark,
        "usage_charges",
        [
            (
                1,
                utc_time("2025-07-11T23:55:59.5"),
                utc_time("23:59"),
                1.0,
                "rg",
                "vm",
                "BRL",
            )
        ],
    )
    assigned_df = assign_charges_to_polls(charges_df, lookback_minutes=11).select(
        "poll_minute", "usage_day"
    )
    expected_polls = ["2025-07-11T23:55", "2025-07-12T00:00", "2025-07-12T00:05"]
    assert_rows_equal(
        assigned_df, [(poll, date(2025, 7, 11)) for poll in expected_polls]
    )
    assert "Join" not in get_physical_plan(assigned_df)
