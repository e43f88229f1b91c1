"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def _open_duckdb_relation(sql: str, data_dir: str):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_glob}')"
        )
    return connection, connection.sql(sql)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    connection, relation = _open_duckdb_relation(sql, data_dir)
    with connection:
        return relation.fetchall()


def _sort_key(row: tuple, is_float: list[bool]) -> tuple:
    keys = [(value is None, value) for value in row]
    exact_keys = [
        key for key, is_float_column in zip(keys, is_float) if not is_float_column
    ]
    return exact_keys, [
        key for key, is_float_column in zip(keys, is_float) if is_float_column
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    return actual == expected


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    is_float = [
        any(isinstance(value, float) for value in column) for column in zip(*expected)
    ]
    row_key = partial(_sort_key, is_float=is_float)
    diffs = [
        (tuple(row), expected_row)
        for row, expected_row in zip(
            sorted(actual, key=row_key), sorted(expected, key=row_key)
        )
        if len(row) != len(expected_row)
        or not all(map(_values_match, row, expected_row))
    ]
    assert (
        not diffs
    ), f"{len(diffs)} rows differ, such as {diffs[0][0]} instead of {diffs[0][1]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's column names, types and rows."""
    connection, relation = _open_duckdb_relation(sql, data_dir)
    with connection:
        types = [str(dtype).lower().replace(" ", "") for dtype in relation.types]
        schema = [
            (name, SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(relation.columns, types)
        ]
        expected = relation.fetchall()
    assert result_df.dtypes == schema, f"{result_df.dtypes} instead of {schema}"
    assert_rows_equal(result_df.collect(), expected)
