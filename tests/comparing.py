"""Assertion helpers that compare Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from comptoir.plans.catalogue import load_sql_spec, prepend_sql_dependencies
from comptoir.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = (
            sorted(map(str, path.glob("*.parquet"))) if path.is_dir() else [str(path)]
        )
        if path.exists() and files:
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet({files})")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the library's SQL files in ``-- Uses:`` lines."""
    return connect(data_dir).execute(prepend_sql_dependencies(sql)).fetchall()


def assert_matches_sql_spec(result: DataFrame, job: str, data_dir: str) -> None:
    """Assert that ``result`` matches the column names, types and rows produced by the job's SQL spec."""
    assert_equals_sql(result, load_sql_spec(job), data_dir)


def assert_equals_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the column names, types and rows produced by a self-contained query."""
    connection = connect(data_dir)
    duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert_same_rows(result, connection.execute(sql).fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        floats = [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=floats_last_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
