"""Helpers for comparing results as multisets of rows, ignoring order."""

import datetime
import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flightloom.sources.tables import ALL_TABLES
from flightloom.sql_forms import build_duckdb_sql


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        _format_value(value) for value in row if not isinstance(value, float)
    ]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _format_value(value) -> str:
    return value.isoformat() if isinstance(value, datetime.datetime) else repr(value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            (
                collect_rows(result)
                if isinstance(result, (DataFrame, pa.Table))
                else result
            ),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = table.path(data_dir)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.sql(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that columns and rows match the reference SQL, which must return rows to avoid a vacuous pass."""
    expected = run_sql(build_duckdb_sql(query_name), data_dir)
    assert expected.num_rows, f"these tables give {query_name} no rows"
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
