"""Unit tests for column expressions."""

import math
from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from costlake.functions import amounts, paths, records, regression, times
from tests.building import utc_time, make_df, path
from tests.comparing import to_tuples


@pytest.fixture
def check(spark):
    """Provide a helper asserting that a single-column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, input_type: str, cases: dict) -> None:
        df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
        results = [
            result for (result,) in to_tuples(df.select(column_fn(col("value"))))
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_parse_minute_requires_exact_format_and_valid_timestamp(check):
    rejected = [
        "2025-02-29T10:00",
        "2025-07-11T24:00",
        "2025-07-11T10:60",
        "2025-07-11T10:00:00",
        "2025-07-11 10:00",
    ]
    rejected += [
        "2025-07-11T10:00\n",
        " 2025-07-11T10:00",
        "2025-7-11T10:00",
        "20250711",
        "",
        None,
    ]
    accepted = {
        "2024-02-29T23:59": datetime(2024, 2, 29, 23, 59),
        "1969-12-31T23:55": datetime(1969, 12, 31, 23, 55),
    }
    check(times.parse_minute, "string", accepted | dict.fromkeys(rejected))


def test_parse_compact_day_requires_valid_eight_digit_date(check):
    rejected = dict.fromkeys([20230229, 20231301, 202311, 0, -2023112, 202311200, None])
    check(times.parse_compact_day, "bigint", {20240229: date(2024, 2, 29)} | rejected)


def test_datetime_functions_use_utc_regardless_of_session_timezone(check):
    end_of_day = utc_time("2025-07-11T23:59:59.999999")
    pre_epoch = utc_time("1969-12-31T23:58:30.5")
    check(
        times.format_minute,
        "timestamp",
        {end_of_day: "2025-07-11T23:59", pre_epoch: "1969-12-31T23:58"},
    )
    check(
        times.utc_day,
        "timestamp",
        {end_of_day: date(2025, 7, 11), pre_epoch: date(1969, 12, 31)},
    )
    check(
        lambda ts: times.floor_time(ts, 300),
        "timestamp",
        {end_of_day: utc_time("23:55"), pre_epoch: utc_time("1969-12-31T23:55")},
    )
    check(times.midnight, "date", {date(2025, 7, 11): utc_time("00:00")})


def test_timestamp_literal_preserves_instant_of_timezone_aware_datetime(spark):
    brazil_time = datetime(2025, 7, 11, 7, 0, tzinfo=timezone(timedelta(hours=-3)))
    literals_df = spark.range(1).select(
        times.timestamp_literal(brazil_time).alias("aware"),
        times.timestamp_literal(utc_time("10:00")).alias("naive"),
    )
    assert to_tuples(literals_df) == [(utc_time("10:00"), utc_time("10:00"))]


def test_extract_path_parts(check):
    check(
        lambda value: array(*paths.extract_path_parts(value).values()),
        "string",
        {
            path("vm"): ["sub-0", "cloud.compute", "vm"],
            path("vm").replace("resourcegroups", "resourceGroups"): [
                "",
                "cloud.compute",
                "vm",
            ],
            path("vm")
            + "/providers/other/rules/r 1 ": ["sub-0", "cloud.compute", "r 1 "],
            path("vm") + "/": ["sub-0", "cloud.compute", ""],
            "no-slash": ["", "", ""],
            None: [None, None, None],
        },
    )


def test_landing_object_name_uses_full_path_when_it_has_no_slash(check):
    check(
        lambda value: paths.landing_object_name(value, lit("2025-07-11T10:00")),
        "string",
        {
            path("vm-T"): "inbound/vm-T_2025_07_11_10_00.json",
            "plan": "inbound/plan_2025_07_11_10_00.json",
        },
    )


def test_parse_amount_accepts_only_finite_decimal_numbers(check):
    rejected = dict.fromkeys(
        ["1,5", "1.5d", "0x1p3", "NaN", "Infinity", "1e999", "n/a", "", None]
    )
    check(
        amounts.parse_amount,
        "string",
        {"1.5": 1.5, " -2 ": -2.0, "1.3E-300": 1.3e-300, ".5": 0.5} | rejected,
    )


def test_percent_change(check):
    check(
        lambda pair: amounts.percent_change(pair[1], pair[0]),
        "array<double>",
        {
            (10.0, 12.0): 20.0,
            (800.0, 801.0): 0.13,
            (800.0, 799.0): -0.13,
            (-2.0, -1.0): -50.0,
            (0.0, 5.0): 0.0,
            (None, 5.0): 0.0,
            (0.0, None): 0.0,
            (5.0, None): None,
        },
    )


def test_trend_label_treats_null_change_as_stable(check):
    check(
        amounts.trend_label,
        "double",
        {0.01: "Subindo", -0.01: "Descendo", 0.0: "Estável", None: "Estável"},
    )


def test_totals_are_independent_of_partitioning(spark):
    rng = Random(7)
    costs = [(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 6),) for _ in range(2000)]
    df = make_df(spark, "cost double", costs)
    totals = {
        df.repartition(num_partitions).select(amounts.total("cost")).first()[0]
        for num_partitions in (1, 3, 8)
    }
    assert len(totals) == 1
    assert totals.pop() == pytest.approx(
        math.fsum(cost for (cost,) in costs), rel=1e-14
    )


@pytest.mark.parametrize(
    ("costs", "expected"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([1.0, -1.0, 1e-25], 1e-25),
        ([1e-40, 1e-40], 2e-40),
        ([1e30, 1e30], 2e30),
        ([9e14] * 20, 1.8e16),
        ([None], None),
    ],
)
def test_totals_neither_underflow_nor_overflow(spark, costs, expected):
    df = make_df(spark, "cost double", [(cost,) for cost in costs])
    assert df.select(amounts.total("cost")).first()[0] == expected


def test_parse_json_object_requires_single_complete_object(check):
    # Synthetic malformed payloads, typical of a dropped connection or a faulty producer.
    rejected = [
        '{"a": "x"',
        '{"a": "x"} junk',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}]',
    ]
    rejected += [
        '[{"a": "x"}]',
        "{'a': 'x'}",
        '{"a": NaN}',
        '{"a": "x",}',
        "null",
        "7",
        "",
        None,
    ]
    rejected += ['{"a": "x"},{"_end":true}] junk', '{"a": "x"},{"_end":""}]']
    accepted = {
        ' {"a": "\\u00e9"}\n': {"a": "é"},
        '{"a": 7, "b": {}}': {"a": "7"},
        '{"A": "x"}': {"a": None},
    }
    check(
        lambda text: records.parse_json_object(text, "a: string"),
        "string",
        accepted | dict.fromkeys(rejected),
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0, 1), (60, 2)], 12.0),
        ([(60, 1), (60, 3)], 2.0),
        ([(0, 3), (30, 0), (60, 0)], -30.5),
        ([(60, 1)], None),
    ],
)
def test_direct_and_preaggregated_regression_predictions_match(spark, points, expected):
    df = make_df(spark, "x double, y double", points)
    x = col("x")
    y = col("y")
    sums_df = df.select(
        *(
            F.sum(term).alias(name)
            for name, term in regression.regression_terms(x, y).items()
        )
    )
    assert df.select(regression.linear_fit_predict(x, y, lit(660))).first()[
        0
    ] == pytest.approx(expected)
    assert sums_df.select(regression.predict_from_sums(lit(660))).first()[
        0
    ] == pytest.approx(expected)
