"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillsight.catalog import Query, get_reference_sql
from tillsight.sources.schemas import SCHEMAS


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB, with a view registered for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.execute(statement)


def _normalize_value(value):
    """Recursively convert rows, structs and arrays to tuples."""
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0, 0) if value is None else (1, value)


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or list as a sorted list of tuples, nulls first."""
    return sorted(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert that the rows are equal as multisets, allowing only for floating-point rounding error."""
    found = sorted_rows(found)
    expected = sorted_rows(expected)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        )
        assert rows_match, f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that the columns and rows match the output of the query's reference SQL on ``data_dir``."""
    expected = run_sql(data_dir, get_reference_sql(query))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())
