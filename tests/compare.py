"""Helpers for comparing Spark results against DuckDB queries or expected rows computed in Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet datasets in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as timezone-naive UTC."""
    return _sort_rows(
        zip(*(column.to_pylist() for column in _normalize_table(result).columns))
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object, margin: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=margin)
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], margin: float = 1e-12
) -> None:
    """Assert that the result equals the expected rows, ignoring order. Only floats are compared with a tolerance."""
    actual_rows = rows_of(result)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, margin) for pair in pairs
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query."""
    actual = _normalize_table(result)
    expected = _normalize_table(run_sql(data_dir, sql))
    assert (
        actual.schema == expected.schema
    ), f"found {actual.schema}, wanted {expected.schema}"
    assert_rows(actual, rows_of(expected))
