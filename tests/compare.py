"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetframe.definitions import get_sql_definition, with_shared_subqueries


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _execute_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return _strip_timezones(connection.sql(statement).to_arrow_table())


def run_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir`` and the shared subqueries."""
    return _execute_sql(data_dir, with_shared_subqueries(sql))


def run_sql_definition(job: Callable, data_dir: str) -> pa.Table:
    """Run the job's SQL definition in DuckDB and return the result."""
    return _execute_sql(data_dir, get_sql_definition(job))


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return _strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )


def rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as tuples, with timestamps as Unix microseconds to support dates past Python's year 9999 limit."""
    if isinstance(result, list):
        return result
    columns = (
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in to_arrow_table(result)
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def get_single_row(result: DataFrame | pa.Table) -> dict:
    (row,) = to_arrow_table(result).to_pylist()
    return row


def _sort_rows(records: list[tuple], float_indices: set[int]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is not None, value)
            for index, value in enumerate(row)
            if index not in float_indices
        ]
        return exact_keys + [
            (row[index] is not None, round(row[index] or 0, 6))
            for index in sorted(float_indices)
        ]

    return sorted(records, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match, with a 1e-9 tolerance for floats, and that schemas match if both sides have one."""
    if not isinstance(actual, list) and not isinstance(expected, list):
        actual, expected = to_arrow_table(actual), to_arrow_table(expected)
        assert actual.schema == expected.schema
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    if not ordered:
        float_indices = {
            index
            for row in expected
            for index, value in enumerate(row)
            if isinstance(value, float)
        }
        actual, expected = _sort_rows(actual, float_indices), _sort_rows(
            expected, float_indices
        )
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
