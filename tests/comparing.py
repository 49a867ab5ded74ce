"""Assertion helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantry.sources.schemas import SCHEMAS


def run_sql(query: str, source: str) -> pa.Table:
    """Run a DuckDB query against the tables in the warehouse directory ``source``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(f"{source}/{name}.parquet").exists():
                connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.5e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, source: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(query, source)
    actual_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in actual_table.schema
    ]
    expected_fields = [(field.name, field.type) for field in expected_table.schema]
    assert (
        actual_fields == expected_fields
    ), f"columns {actual_fields} instead of {expected_fields}"
    assert_rows(
        to_tuples(actual_table.cast(pa.schema(actual_fields))),
        to_tuples(expected_table),
    )
