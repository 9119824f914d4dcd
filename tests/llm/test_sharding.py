"""Tests for sharding with virtual slots."""

import zlib
from random import Random

import pytest

from costlake.llm.sharding import (
    SlotMapStore,
    compute_record_metadata,
    plan_shards,
    rebalance,
    build_shard_manifest,
    write_shards,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents


@pytest.fixture
def store(spark, tmp_path) -> SlotMapStore:
    return SlotMapStore(spark, str(tmp_path / "map"))


@pytest.fixture(scope="module")
def records(spark):
    """Return metadata for a skewed corpus: one text makes up a third of the rows, and the rest appear twice each."""
    rng = Random(2)
    texts = [f"{i} " + "x" * rng.randrange(400) for i in range(2_000)]
    return compute_record_metadata(
        make_documents(spark, texts * 2 + ["copy " * 40] * 2_000)
    )


def test_shards_are_balanced_contiguous_and_colocate_duplicates_except_hot_keys(
    records, store
):
    manifest_pdf = build_shard_manifest(
        records, plan_shards(records, store, shards=6)
    ).toPandas()
    shard_sizes = manifest_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(6))
        and shard_sizes.max() < 1.001 * shard_sizes.min()
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in manifest_pdf.groupby("shard").position
    )
    assert manifest_pdf.groupby(
        "text_hash"
    ).shard.nunique().value_counts().to_dict() == {1: 2_000, 6: 1}


def test_scale_out_moves_slots_only_to_new_shard_and_keeps_version_history(
    records, store
):
    initial_map = plan_shards(records, store, shards=6)
    assert (
        plan_shards(records, store, shards=6) == initial_map and store.load(2) is None
    )

    expanded_map = plan_shards(records, store, shards=7)
    assert {
        new
        for old, new in zip(
            initial_map.shard_of_slot, expanded_map.shard_of_slot, strict=True
        )
        if new != old
    } == {6}
    shard_sizes = (
        build_shard_manifest(records, expanded_map)
        .toPandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert shard_sizes.max() < 1.01 * shard_sizes.min()
    assert (store.load(1), store.load(2), store.load()) == (
        initial_map,
        expanded_map,
        expanded_map,
    )


def test_rebalance_moves_slots_only_when_needed():
    assert rebalance([0, 0, 1, 1], [5, 5, 5, 6], shards=2, tolerance=0.1) == [
        0,
        0,
        1,
        1,
    ]
    assert rebalance([0, 0, 0, 1], [6, 4, 2, 4], shards=2, tolerance=0.1) == [
        0,
        1,
        0,
        1,
    ]
    assert rebalance([0, 1, 2, 2], [4, 3, 2, 1], shards=2, tolerance=0.1) == [
        0,
        1,
        1,
        0,
    ]
    assert rebalance([None] * 4, [0] * 4, shards=2, tolerance=0.1) == [0, 1, 0, 1]


def test_written_shards_match_manifest_for_edge_case_rows(spark, store, tmp_path):
    docs_df = make_edge_case_documents(spark)
    metadata_df = compute_record_metadata(docs_df)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_rows_equal(
        metadata_df.drop("text_hash"),
        [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded],
    )

    slot_map = plan_shards(metadata_df, store, shards=3)
    write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    manifest_df = build_shard_manifest(metadata_df, slot_map)
    assert_rows_equal(
        written_df.select("doc_id", "shard"), manifest_df.select("doc_id", "shard")
    )
    assert_rows_equal(written_df.drop("shard", "virtual_slot"), docs_df.drop("shard"))
    assert manifest_df.select("shard", "position").distinct().count() == len(
        EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark, store):
    metadata_df = compute_record_metadata(make_documents(spark, []))
    assert build_shard_manifest(
        metadata_df, plan_shards(metadata_df, store, shards=2)
    ).isEmpty()
