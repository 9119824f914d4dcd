"""Tests for reading bronze, silver and gold layers written by an external pipeline."""

import pytest

from costlake.functions.records import WIRE_NAMES
from costlake.operators.gold import gold
from costlake.operators.silver import silver
from costlake.sources.layers import LEGACY_NAMES, read_layer
from tests.building import utc_time, make_df, make_snapshot
from tests.comparing import assert_rows_equal

ROWS = [
    *[make_snapshot("vm", "2025-07-10T10:00", 1e-300)] * 2,
    (None, "", " é ", None, "", "2025-07-11"),
    (0.0, None, None, "", None, "007"),
]


@pytest.fixture
def bronze(spark):
    return make_df(spark, "bronze_costs", ROWS)


@pytest.mark.parametrize(
    ("file_format", "names"),
    [("parquet", {}), ("orc", WIRE_NAMES), ("json", WIRE_NAMES)],
)
def test_bronze_round_trips_without_modifying_source(
    spark, tmp_path, bronze, file_format, names
):
    bronze.withColumnsRenamed(names).write.save(
        str(tmp_path / "layer"), file_format, partitionBy="data_ref"
    )
    files_before = sorted(tmp_path.rglob("*"))
    assert_rows_equal(
        read_layer(spark, "bronze", str(tmp_path / "layer"), file_format), ROWS
    )
    assert sorted(tmp_path.rglob("*")) == files_before


def test_reads_silver_and_gold_with_legacy_column_names(spark, tmp_path, bronze):
    gold_df = gold(silver(bronze))
    gold_df.withColumnsRenamed(LEGACY_NAMES).write.parquet(
        str(tmp_path / "layer"), partitionBy="data_ref"
    )
    assert_rows_equal(read_layer(spark, "gold", str(tmp_path / "layer")), gold_df)
    assert_rows_equal(
        read_layer(spark, "silver", str(tmp_path / "layer")), silver(bronze)
    )


def test_missing_or_empty_directory_reads_as_empty_layer(spark, tmp_path):
    (tmp_path / "empty" / "data_ref=2025-07-11").mkdir(parents=True)
    (tmp_path / "empty" / "_SUCCESS").touch()
    for name in ("missing", "empty"):
        assert read_layer(spark, "bronze", str(tmp_path / name)).isEmpty()


def test_rejects_mismatched_schema_format_or_partition_layout(spark, tmp_path, bronze):
    location = str(tmp_path / "layer")
    bronze.write.parquet(location, partitionBy="data_ref")
    with pytest.raises(ValueError, match="no column subscription_id"):
        read_layer(spark, "silver", location)
    with pytest.raises(ValueError, match="cannot be read as orc"):
        read_layer(spark, "bronze", location, "orc")
    bronze.write.parquet(location, "append")
    with pytest.raises(ValueError, match="inside and outside"):
        read_layer(spark, "bronze", location)
