"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection


def collect_by_customer(df: DataFrame, *columns: str) -> dict:
    """Map each customer ID to its column value, or a tuple of values. IDs must be unique."""
    rows = df.select("customer_id", *columns).collect()
    values_by_customer = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows
    }
    assert len(values_by_customer) == len(rows), "a customer occurs twice"
    return values_by_customer


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows are equal, with a 1e-9 float tolerance. Check order only if ``ordered``."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        is_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert is_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def get_spark_types(
    connection: duckdb.DuckDBPyConnection, sql: str
) -> list[tuple[str, str]]:
    """Return the column names of a DuckDB query with their equivalent Spark type names."""
    columns = connection.sql(f"DESCRIBE FROM ({sql})").fetchall()
    return [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in columns
    ]


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected_types = get_spark_types(connection, sql)
        expected_rows = connection.sql(sql).fetchall()
    assert (
        result_df.dtypes == expected_types
    ), f"found {result_df.dtypes}, expected {expected_types}"
    assert_same_rows(result_df.collect(), expected_rows, ordered)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` on the ``name`` parameter of each selected test using the calling fixture.

    Planning dominates the runtime of queries on small tables, so running them concurrently is
    much faster. Each test then calls ``result()`` on its own future.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in names}


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]
