"""Edge case tests for the silver layer, gold layer and star schema."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from costlake.model import (
    DIMENSION_SCHEMA,
    FACT_SCHEMA,
    NAME_KEY_COLUMNS,
    RESOURCE_KEY_COLUMNS,
)
from costlake.operators import star
from costlake.operators.gold import gold
from costlake.operators.reports import STANDARD_REPORTS, run_report
from costlake.operators.silver import silver
from costlake.plans import serving
from tests.building import utc_time, make_df, make_snapshot
from tests.comparing import assert_rows_equal, to_tuples


@pytest.fixture
def bronze(spark):
    return lambda *rows: make_df(spark, "bronze_costs", rows)


def test_midnight_reset_produces_negative_pct_change(bronze):
    silver_df = silver(
        bronze(
            make_snapshot("vm", "23:55", 10.0),
            make_snapshot("vm", "2025-07-12T00:00", 1.0),
        )
    )
    assert_rows_equal(
        silver_df.select("cost", "pct_change"), [(10.0, 0.0), (1.0, -90.0)]
    )


def test_each_tied_latest_row_gets_a_tombstone(bronze):
    silver_df = silver(
        bronze(
            make_snapshot("old", "10:00", 1.0),
            make_snapshot("old", "10:00", 2.0),
            make_snapshot("new", "10:05", 1.0),
        )
    )
    inactive_df = silver_df.filter("resource_name = 'old'").select("cost", "pct_change")
    assert_rows_equal(
        inactive_df, [(1.0, 0.0), (2.0, 100.0), (0.0, -100.0), (0.0, 0.0)]
    )


@pytest.mark.parametrize(
    ("series", "expected"),
    [
        (
            RESOURCE_KEY_COLUMNS,
            [("a", "Inativo", 0.0), ("a", "Inativo", -100.0), ("b", "Ativo", 0.0)],
        ),
        (NAME_KEY_COLUMNS, [("a", "Ativo", 0.0), ("b", "Ativo", 50.0)]),
    ],
)
def test_same_name_in_two_resource_groups_is_grouped_by_series_key(
    bronze, series, expected
):
    silver_df = silver(
        bronze(
            make_snapshot("vm", "10:00", 2.0, "a"),
            make_snapshot("vm", "10:05", 3.0, "b"),
        ),
        series,
    )
    assert_rows_equal(
        silver_df.select("resource_group", "status", "pct_change"), expected
    )


def test_forecast_is_exact_for_linear_data_and_overwrites_stale_value(bronze):
    silver_df = silver(
        bronze(
            make_snapshot("vm", "10:00", 1.0),
            make_snapshot("vm", "10:01", 2.0),
            make_snapshot("vm", "10:30", None),
        )
    )
    assert_rows_equal(
        gold(gold(silver_df, horizon=0)).select("forecast_cost"), [(12.0,)] * 3
    )


def test_resources_with_same_concatenated_key_get_distinct_surrogate_keys(bronze):
    colliding_snapshots = make_snapshot(
        "a_b", "10:00", 1.0, subscription="c"
    ), make_snapshot("a", "10:00", 2.0, subscription="b_c")
    gold_df = gold(silver(bronze(*colliding_snapshots)))
    assert_rows_equal(
        star.facts(gold_df, star.build_dimension(gold_df)).select(
            "resource_key", "cost"
        ),
        [(1, 2.0), (2, 1.0)],
    )


def test_stable_keys_are_preserved_when_resources_are_added(lake, bronze):
    serving.load_star(
        lake,
        gold(
            silver(
                bronze(
                    make_snapshot("m", "10:00", 1.0), make_snapshot("z", "10:00", 2.0)
                )
            )
        ),
    )
    next_batch_df = gold(
        silver(
            bronze(make_snapshot("a", "10:05", 3.0), make_snapshot("z", "10:05", 4.0))
        )
    )
    serving.load_star(lake, next_batch_df, stable_keys=True)

    resources_df = lake.catalog.read("resource_dimension").select(
        "resource_key", "resource_name", "status"
    )
    assert_rows_equal(
        resources_df, [(1, "m", "Inativo"), (2, "z", "Ativo"), (3, "a", "Ativo")]
    )
    assert_rows_equal(
        lake.catalog.read("cost_fact").select("resource_key", "cost"),
        [(3, 3.0), (2, 4.0)],
    )
    assert_rows_equal(
        serving.merge_dimension(lake, next_batch_df).select("merge_action"),
        [("unchanged",)] * 3,
    )


def test_views_reflect_reload_without_being_recreated(lake, bronze):
    serving.load_star_from_bronze(lake, bronze(make_snapshot("vm", "10:00", 1.0)))
    assert to_tuples(lake.catalog.read("resource_totals")) == [("vm", 1.0)]

    serving.load_star_from_bronze(lake, bronze(make_snapshot("db", "10:00", 2.0)))
    assert to_tuples(lake.catalog.read("resource_totals")) == [("db", 2.0)]


def test_reports_keep_orphan_facts_and_resources_without_facts(spark):
    resources_df = make_df(
        spark,
        DIMENSION_SCHEMA,
        [(n, f"vm-{n}", "s", "rg", "p", "Ativo", "BRL", None) for n in (1, 2)],
    )
    facts_df = make_df(
        spark,
        FACT_SCHEMA,
        [
            (1, 5.0, 1.0, None, utc_time("10:00")),
            (9, 7.0, 0.0, None, utc_time("10:00")),
        ],
    )

    totals_df = run_report(
        STANDARD_REPORTS["resource_group_totals"],
        resources=resources_df,
        facts=facts_df,
    )
    assert to_tuples(totals_df) == [("rg", 5.0), (None, 7.0)]
    resource_info_df = run_report(
        STANDARD_REPORTS["resource_information"], resources=resources_df, facts=facts_df
    )
    assert_rows_equal(
        resource_info_df.select("resource_name", "pct_change"),
        [("vm-1", 1.0), ("vm-2", None)],
    )
    assert_rows_equal(
        star.build_cost_detail(resources_df, facts_df).select("resource_key", "cost"),
        [(1, 5.0), (2, None)],
    )
