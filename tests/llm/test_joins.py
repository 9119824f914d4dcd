"""Tests for skew-resistant joins and connected components."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from costlake.llm.components import connected_components
from costlake.llm.joins import (
    BROADCAST_BYTES_SETTING,
    SaltedGroups,
    lookup_join,
    sparse_lookup_join,
)
from costlake.llm.key_filter import BLOCK_BYTES, KeyBloomFilter
from costlake.operators.relational import null_safe_join
from tests.building import make_df, settings
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import brute_force
from tests.llm.corpus import NO_BROADCAST_SETTINGS
from tests.measuring import get_physical_plan

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    return spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 500) AS key")


def test_salted_groups_attach_aggregates_without_partition_skew(spark, skewed):
    groups = SaltedGroups(skewed, ["key"], spread_by="id")
    with settings(spark, NO_BROADCAST_SETTINGS | MANY_PARTITIONS_SETTINGS):
        rows = to_tuples(
            groups.attach(groups.aggregate(rows=F.count("*"))).withColumn(
                "task", spark_partition_id()
            )
        )
    group_sizes = Counter(key for _, key, _, _ in rows)
    assert len(rows) == 9_000 and all(
        count == group_sizes[key] for _, key, count, _ in rows
    )
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 600


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_broadcasts_only_within_size_limit(spark, skewed, how):
    lookup_df = make_df(
        spark, "key long, label string", [(None, "hot"), (1, "cold"), (-1, "unused")]
    )
    broadcast_join_df = lookup_join(skewed, lookup_df, ["key"], "id", how)
    with settings(spark, NO_BROADCAST_SETTINGS):
        shuffle_join_df = lookup_join(skewed, lookup_df, ["key"], "id", how)
        assert "Broadcast" in get_physical_plan(
            broadcast_join_df
        ) and "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert_rows_equal(
            shuffle_join_df, null_safe_join(skewed, lookup_df, ["key"], how)
        )
    assert_rows_equal(broadcast_join_df, shuffle_join_df)


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi", "inner"])
@pytest.mark.parametrize("limit", [-1, BLOCK_BYTES])
def test_sparse_lookup_matches_null_safe_join_with_saturated_or_disabled_bloom_filter(
    spark, how, limit
):
    key_expr = (
        "IF(id = 0, NULL, named_struct('id', NULLIF(id, 3), 'hash', id % 7)) AS key"
    )
    df = spark.range(600).selectExpr("id % 300 AS id").selectExpr("id", key_expr)
    lookup_df = spark.range(0, 45_000, 3).selectExpr(key_expr, "-id AS label")
    with settings(spark, NO_BROADCAST_SETTINGS | {BROADCAST_BYTES_SETTING: str(limit)}):
        assert_rows_equal(
            sparse_lookup_join(df, lookup_df, ["key"], how),
            null_safe_join(df, lookup_df, ["key"], how),
        )


def test_bloom_filter_matches_all_keys_with_few_false_positives_and_no_shuffle(spark):
    candidates_df, unmatched_df = KeyBloomFilter(
        spark.range(10_000), ["id"], 2**20
    ).split(spark.range(110_000))
    assert candidates_df.filter("id < 10000").count() == 10_000
    assert 99_000 < unmatched_df.count() == 110_000 - candidates_df.count()
    assert "hashpartitioning" not in get_physical_plan(unmatched_df)


def test_empty_bloom_filter_matches_nothing_and_rejects_mismatched_key_types(spark):
    empty_filter = KeyBloomFilter(spark.range(0), ["id"], 2**20)
    assert [df.count() for df in empty_filter.split(spark.range(5))] == [0, 5]
    with pytest.raises(TypeError):
        empty_filter.split(spark.range(5).selectExpr("int(id) AS id"))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(300, 500)),
        (7, 7),
        (300, 999),
    ]
    edges += [
        (rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(90)
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(make_df(spark, "node long, peer long", edges))
    assert_rows_equal(
        result_df,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )
