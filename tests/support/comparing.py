"""Helpers for comparing results as row multisets and computing expected results with DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from marketstrata.crosscheck import build_crosscheck_sql


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def expected(data_dir, statement_name, query="SELECT * FROM result"):
    """Return the result of a cross-check statement, or of ``query`` over that result."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH result AS ({build_crosscheck_sql(statement_name)}) {query}")
        .to_arrow_table()
    )


def to_sorted_rows(table):
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def get_sort_key(row):
        non_float_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, table), key=get_sort_key)


def assert_same_rows(actual_rows, expected_rows):
    """Assert that rows match as multisets, with a tolerance for floating-point error from summation order."""

    def to_approx_row(row):
        return tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )

    actual_rows = to_sorted_rows(actual_rows)
    expected_rows = to_sorted_rows(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or actual_row == to_approx_row(
            expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
