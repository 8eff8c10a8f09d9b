"""Helpers for comparing Spark results with DuckDB or pure-Python reference results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.sources.tables import SCHEMAS, table_path


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, converting timezone-aware timestamps to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return list(zip(*columns))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts keyed by column name."""
    return [dict(zip(df.columns, row)) for row in collect_tuples(df)]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding errors."""
    left, right = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, skip: Sequence[str] = ()
) -> None:
    """The result, without the columns in ``skip``, has the columns and rows of the SQL."""
    expected = run_duckdb_query(data_dir, sql)
    actual = result.drop(*skip)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_tuples(expected))


def _to_utc(value: object) -> object:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
