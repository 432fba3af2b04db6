"""Compare Spark results with expected rows, ignoring row order."""

from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from feedops.sources.schemas import TABLE_SCHEMAS


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    columns, rows = run_sql(folder, sql)
    assert result.columns == columns
    assert_rows(result, rows)
