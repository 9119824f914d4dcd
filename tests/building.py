"""Helpers for building small test inputs. All paths, IDs and costs in the tests are synthetic."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costlake.plans.lake import Lake
from costlake.sources.inputs import INPUT_SCHEMAS

DAY = "2025-07-11"


def usage_minute(time: str) -> str:
    """Return a usage minute string; a bare ``HH:mm`` uses ``DAY`` as its date."""
    return f"{DAY}T{time}" if len(time) == 5 else time


def utc_time(time: str) -> datetime:
    """Parse a UTC timestamp; a bare ``HH:mm`` uses ``DAY`` as its date."""
    return datetime.fromisoformat(usage_minute(time))


def path(
    name: str,
    group: str = "rg-app",
    subscription: str = "sub-0",
    provider: str = "cloud.compute",
) -> str:
    """Build a well-formed resource path."""
    return f"/subscriptions/{subscription}/resourcegroups/{group}/providers/{provider}/items/{name}"


def make_snapshot(
    name: str,
    time: str,
    cost: float | None,
    group: str = "rg-app",
    ingest_day: str = "",
    **path_parts,
) -> tuple:
    """Build a bronze row. The ingest day defaults to the usage day."""
    return (
        cost,
        usage_minute(time),
        group,
        path(name, group, **path_parts),
        "BRL",
        ingest_day or usage_minute(time)[:10],
    )


def make_record(name: str, time: str, cost: object, group: str = "rg-app") -> str:
    """Build a cost record as a JSON string."""
    fields = {
        "PreTaxCost": cost,
        "UsageDate": usage_minute(time),
        "ResourceGroup": group,
    }
    return json.dumps({**fields, "ResourceId": path(name, group), "Currency": "BRL"})


def make_response(columns: Sequence[object], rows: Sequence[object]) -> str:
    """Build a cost API response body."""
    return json.dumps(
        {"properties": {"columns": [{"name": name} for name in columns], "rows": rows}}
    )


def make_landing_file(name: str, text: str | None, modified_at: str = "12:00") -> tuple:
    """Build one row of a landing bucket file listing."""
    return name, utc_time(modified_at), len(text or ""), text


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a Spark DDL string or an input table name; naive timestamps are UTC."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame, interpreting ``schema`` and ``rows`` as in ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_file(data_dir: Path, table: str, rows: Sequence[tuple]) -> None:
    """Add one Parquet file to an input table in a data directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_inputs(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to a data directory and return its path. Omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def to_local_path(location: str) -> Path:
    """Convert a location to a local filesystem path, stripping any ``file:`` scheme."""
    return Path(location.removeprefix("file://").removeprefix("file:"))


def reopen_lake(lake: Lake) -> Lake:
    """Open a new instance of the same lake, as the next job run would."""
    return Lake(lake.spark, lake.root, lake.catalog.database)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrashError(Exception):
    """Raised to simulate a job crash at a chosen point."""


def stop(*_args, **_kwargs) -> None:
    """Raise ``SimulatedCrashError``. Can replace any function to inject a failure."""
    raise SimulatedCrashError


@contextmanager
def stopping(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a function to crash when its positional arguments satisfy ``when``, and assert that the block crashes."""
    original = getattr(owner, name)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrashError):
        patch.setattr(
            owner,
            name,
            lambda *args, **kwargs: (
                stop() if when(*args) else original(*args, **kwargs)
            ),
        )
        yield
