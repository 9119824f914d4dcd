"""Tests for estimates and trained models, validated against brute-force results or held-out days."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from costlake.models import next_day, profiles
from costlake.models.robust_trend import fit_robust_trends
from costlake.operators.billing import filter_billed_lines, estimate_resource_counts
from costlake.operators.closes import QUANTILES, compute_cost_quantiles
from costlake.plans import training
from costlake.queries import billing, forecasts, resources
from tests.building import make_df
from tests.comparing import (
    assert_matches_plain_sql,
    assert_rows_equal,
    run_plain_sql,
    to_tuples,
)

START_DATE = date(2025, 1, 6)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return f"{data_root}/sf0.01" if request.param == "sample" else awkward_dir


def make_billed_lines(spark, costs_by_resource: dict[str, list[float]]):
    indexed_costs = {
        name: enumerate(costs) for name, costs in costs_by_resource.items()
    }
    rows = [
        (
            f"{name}-{n}",
            "f.json",
            float(cost),
            int(f"{START_DATE + timedelta(days=n):%Y%m%d}"),
            "rg",
            name,
            "BRL",
        )
        for name, costs in indexed_costs.items()
        for n, cost in costs
    ]
    return filter_billed_lines(make_df(spark, "daily_exports", rows))


def compute_least_absolute_deviation(xs: np.ndarray, ys: np.ndarray) -> float:
    """Return the minimum L1 error over the lines through every pair of points, one of which is an optimal fit."""
    i, j = np.array(list(combinations(range(len(xs)), 2))).T
    slopes = (ys[j] - ys[i]) / (xs[j] - xs[i])
    return (
        np.abs(ys - ys[i, None] - slopes[:, None] * (xs - xs[i, None]))
        .sum(axis=1)
        .min()
    )


def test_robust_trend_error_matches_brute_force_optimum(spark, data_dir):
    costs_by_resource = defaultdict(dict)
    for resource, day, _, cost in to_tuples(run_plain_sql("day_costs", data_dir)):
        costs_by_resource[resource][day] = cost
    trends = to_tuples(forecasts.robust_daily_trend(spark, data_dir))

    assert (
        sorted(row[0] for row in trends)
        == sorted(
            name
            for name, daily_costs in costs_by_resource.items()
            if len(daily_costs) >= 14
        )
        != []
    )
    for resource, days_billed, last_day, level, slope in trends:
        daily_costs = costs_by_resource[resource]
        xs = np.array([(day - last_day).days for day in daily_costs])
        ys = np.array(list(daily_costs.values()))
        assert (days_billed, last_day) == (len(daily_costs), max(daily_costs))
        assert (
            np.abs(ys - level - slope * xs).sum()
            <= compute_least_absolute_deviation(xs, ys) + 1e-5 * np.abs(ys).sum()
        )


def test_robust_trend_is_unaffected_by_outliers(spark):
    costs_with_outliers = [
        1000.0 if day in (15, 18) else 10.0 + 2 * day for day in range(20)
    ]
    trends_df = fit_robust_trends(
        make_billed_lines(
            spark,
            {
                "spiky": costs_with_outliers,
                "flat": [3.0] * 14,
                "free": [0.0] * 14,
                "short": [1.0] * 13,
            },
        )
    )
    assert {
        name: (level, slope) for name, _, _, level, slope in to_tuples(trends_df)
    } == {
        "spiky": pytest.approx((48.0, 2.0), abs=1e-2),
        "flat": (3.0, 0.0),
        "free": (0.0, 0.0),
    }


def test_resource_counts_are_exact_within_sketch_capacity(spark, data_dir):
    resources_by_day = defaultdict(set)
    for row in run_plain_sql("dated_exports", data_dir).to_pylist():
        if row["resource_id"] is not None:
            resources_by_day[row["usage_day"]].add(row["resource_id"])

    def count_distinct(end_day: date, window_days: float) -> int:
        return len(
            set().union(
                *(
                    ids
                    for day, ids in resources_by_day.items()
                    if 0 <= (end_day - day).days < window_days
                )
            )
        )

    expected = [
        (
            day,
            count_distinct(day, 1),
            count_distinct(day, 30),
            count_distinct(day, math.inf),
        )
        for day in resources_by_day
    ]
    assert_rows_equal(billing.approx_resource_counts(spark, data_dir), expected)


def test_large_resource_counts_are_within_tolerance_and_ignore_duplicates(spark):
    exports_df = spark.range(300_000).select(
        (20250101 + col("id") % 3).alias("usage_date"),
        col("id").cast("string").alias("resource_id"),
    )
    counts = sorted(to_tuples(estimate_resource_counts(exports_df)))
    for num_days, (_, daily, trailing, cumulative) in enumerate(counts, start=1):
        assert (daily, trailing, cumulative) == pytest.approx(
            (100_000, num_days * 100_000, num_days * 100_000), rel=0.03
        )
    assert_rows_equal(
        estimate_resource_counts(exports_df.union(exports_df).repartition(5)), counts
    )


def test_quantiles_are_observed_costs_within_rank_tolerance(spark, data_dir):
    costs_by_group = defaultdict(list)
    for close in run_plain_sql("daily_close", data_dir).to_pylist():
        if close["cost"] is not None:
            costs_by_group[close["provider"], close["currency"]].append(close["cost"])
    quantile_rows = to_tuples(resources.approx_cost_quantiles(spark, data_dir))

    assert_rows_equal(
        [row[:3] for row in quantile_rows],
        [(*group, len(values)) for group, values in costs_by_group.items()],
    )
    for provider, currency, count, *estimates in quantile_rows:
        ranked_costs = list(
            enumerate(sorted(costs_by_group[provider, currency]), start=1)
        )
        for probability, estimate in zip(QUANTILES.values(), estimates, strict=True):
            assert any(
                cost == estimate and abs(rank - probability * count) <= 1 + count / 1000
                for rank, cost in ranked_costs
            )


def test_large_group_quantiles_are_within_error_bound(spark):
    closes_df = spark.range(1, 200_001).selectExpr(
        "'p' AS provider", "'BRL' AS currency", "CAST(id AS DOUBLE) AS cost"
    )
    assert to_tuples(compute_cost_quantiles(closes_df))[0][3:] == pytest.approx(
        (100_000, 180_000, 198_000), abs=40
    )


def test_next_day_model_beats_naive_forecast_on_held_out_days(spark, data_dir):
    costs = {
        (resource, day): cost
        for resource, day, _, cost in to_tuples(run_plain_sql("day_costs", data_dir))
    }
    last_day = max(day for _, day in costs)
    expected = [
        (resource, day, cost, costs[resource, day - timedelta(days=1)])
        for (resource, day), cost in costs.items()
        if (last_day - day).days < 14 and (resource, day - timedelta(days=1)) in costs
    ]
    scored_rows = to_tuples(forecasts.next_day_cost_model(spark, data_dir))

    assert_rows_equal([row[:4] for row in scored_rows], expected)
    actual, previous, predicted = np.array([row[2:] for row in scored_rows]).T
    assert np.abs(predicted - actual).sum() < 0.9 * np.abs(previous - actual).sum()


def test_held_out_cost_does_not_leak_into_training_or_its_own_prediction(spark, lake):
    def train_and_predict(test_costs: list[float]) -> list[float]:
        examples_df = next_day.build_examples(
            make_billed_lines(
                spark,
                {"vm": [10 + day % 7 + day % 3 for day in range(40)] + test_costs},
            )
        )
        training.train_next_day_model(lake, examples_df.filter("NOT is_test"))
        return [
            row[-1]
            for row in sorted(
                to_tuples(training.score_next_day(lake, examples_df.filter("is_test")))
            )
        ]

    normal_predictions = train_and_predict([12.0] * 14)
    spike_predictions = train_and_predict([900.0] * 14)
    assert normal_predictions[0] == pytest.approx(spike_predictions[0])
    assert normal_predictions[-1] != pytest.approx(spike_predictions[-1])


@pytest.mark.parametrize("costs", [[1.0, 2.0, 4.0], [5.0] * 30, [0.0] * 30])
def test_model_falls_back_to_naive_forecast_without_training_signal(spark, costs):
    examples_df = next_day.build_examples(make_billed_lines(spark, {"vm": costs}))
    scored_df = next_day.score(
        next_day.train(examples_df.filter("NOT is_test")), examples_df.filter("is_test")
    )
    assert_rows_equal(
        scored_df.select("predicted_cost"), scored_df.select("previous_cost")
    )


def test_predicts_zero_when_previous_cost_is_zero(spark):
    examples_df = next_day.build_examples(
        make_billed_lines(
            spark, {"vm": [10 + day % 3 for day in range(40)] + [0.0] * 5}
        )
    )
    scored_df = next_day.score(
        next_day.train(examples_df.filter("NOT is_test")),
        examples_df.filter("previous_cost = 0"),
    )
    assert_rows_equal(scored_df.select("predicted_cost"), [(0.0,)] * 4)


def test_scoring_requires_saved_model(spark, lake):
    with pytest.raises(FileNotFoundError):
        training.score_next_day(lake, spark.range(0))


def test_profile_clustering_converges(spark, data_root):
    clustered = forecasts.cost_profile_clusters(spark, f"{data_root}/sf0.01").toArrow()
    assert_matches_plain_sql(
        clustered.drop("cluster_id"), "spend_profiles", f"{data_root}/sf0.01"
    )

    points = np.array(to_tuples(clustered.select(profiles.SHARE_COLUMNS)))
    labels = clustered["cluster_id"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    assert np.bincount(labels).min() > 1
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 0.001
    ).all()


@pytest.mark.parametrize("night_shares", [[0.5], [0.1, 0.9], [0.0, 0.5, 0.50001, 1.0]])
def test_few_distinct_profiles_are_assigned_separate_clusters(spark, night_shares):
    rows = [
        (night_share, 1 - night_share, 0.0, 0.0)
        for night_share in night_shares[:1] * 200 + night_shares
    ]
    schema = ", ".join(f"{name} double" for name in profiles.SHARE_COLUMNS)
    assignments = to_tuples(
        profiles.cluster_profiles(make_df(spark, schema, rows))
        .select("night_share", "cluster_id")
        .distinct()
    )
    assert sorted(label for _, label in assignments) == list(range(len(night_shares)))
