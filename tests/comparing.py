"""Helpers for comparing results, ignoring row order and floating-point error."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from costlake.queries.plain_sql import plain_sql
from costlake.sources.inputs import INPUT_SCHEMAS

Rows = DataFrame | pa.Table | list[tuple]


def run_plain_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named plain SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(plain_sql(query_name)).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to tuples with naive UTC timestamps, preserving row order."""
    columns = (
        col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in _as_arrow(rows).columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that both sides contain the same rows, including duplicates, in any order."""
    left, right = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(left, right, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_plain_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that a result has the same columns and rows as the named plain SQL query."""
    table = _as_arrow(actual)
    expected = run_plain_sql(query_name, data_dir)
    assert (
        table.column_names == expected.column_names
    ), f"{table.column_names} != {expected.column_names}"
    assert_rows_equal(table, expected)


def _as_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not misalign matching rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(value), _round_for_sort(value))
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, [value is None for value in row], floats


def _round_for_sort(value: float) -> float:
    # Multiply by an irrational factor to keep decimal amounts away from rounding boundaries.
    return (
        0.0
        if math.isnan(value) or abs(value) < 1e-13
        else float(f"{value * math.pi:.9e}")
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
