"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gatetally.sources.tables import SCHEMAS, table_path


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the query result, ignoring row order."""
    assert_same_table(df.toArrow(), query_duckdb(data_dir, query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    if not actual.equals(expected):
        for actual_row, expected_row in zip(
            actual.to_pylist(), expected.to_pylist(), strict=True
        ):
            assert all(
                _is_close(actual_row[name], expected_row[name]) for name in actual_row
            ), f"{actual_row} != {expected_row}"


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with NULLs first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _normalize_table(table: pa.Table) -> pa.Table:
    """Sort the rows and cast timestamps to microseconds so that time zone metadata is ignored."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    normalized = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
